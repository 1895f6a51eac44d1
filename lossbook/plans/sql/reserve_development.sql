WITH per_claim AS (
    SELECT claim_id, min(year(booked_at)) < 2025 AS known, sum(if(year(booked_at) < 2025, change, 0)) AS opening,
        sum(if(year(booked_at) = 2025, change, 0)) AS moved, sum(paid_change) FILTER (year(booked_at) = 2025) AS paid,
        sum(recovery_change) FILTER (year(booked_at) = 2025) AS recovered
    FROM bookings WHERE year(booked_at) < 2026 GROUP BY ALL
)
SELECT line_of_business, loss_year, sum(opening)::DOUBLE AS opening_incurred,
    sum(if(known, moved, 0))::DOUBLE AS known_development, sum(if(known, 0, moved))::DOUBLE AS new_incurred,
    sum(opening + moved)::DOUBLE AS closing_incurred, coalesce(sum(paid), 0)::DOUBLE AS paid_in_year,
    coalesce(sum(recovered), 0)::DOUBLE AS recovered_in_year, count(*) FILTER (known AND moved > 0) AS strengthened,
    count(*) FILTER (known AND moved < 0) AS released
FROM losses JOIN per_claim USING (claim_id)
GROUP BY ALL

SELECT line_of_business, underwriting_year, sum(earned)::DOUBLE AS earned_premium,
    coalesce(sum(n), 0)::BIGINT AS movement_count, coalesce(sum(booked), 0)::DOUBLE AS incurred_loss,
    coalesce(sum(booked), 0) / nullif(sum(earned), 0) AS loss_ratio
FROM valued_policies LEFT JOIN (
    SELECT policy_id, count(*) AS n, sum(change) AS booked FROM bookings WHERE year(booked_at) < 2026 GROUP BY ALL
) USING (policy_id)
GROUP BY ALL

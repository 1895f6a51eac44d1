WITH aged AS (
    SELECT claim_id, line_of_business, date_trunc('quarter', loss_date)::DATE AS loss_quarter,
        unnest(range(4 * (2025 - loss_year) + 5 - quarter(loss_date)))::INT AS age_quarters
    FROM losses
)
SELECT line_of_business, loss_quarter, age_quarters, count(DISTINCT b.claim_id) AS reported_claims,
    coalesce(sum(paid_change), 0)::DOUBLE AS paid_to_date, coalesce(sum(change), 0)::DOUBLE AS incurred_to_date,
    coalesce(sum(recovery_change), 0)::DOUBLE AS recovered_to_date
FROM aged LEFT JOIN bookings b
    ON b.claim_id = aged.claim_id AND booked_at < loss_quarter + to_months(3 * age_quarters + 3)
GROUP BY ALL

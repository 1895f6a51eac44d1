WITH events AS (
    SELECT line_of_business, underwriting_year, inception_date AS day, cents, NULL AS change FROM valued_policies
    UNION ALL
    SELECT line_of_business, underwriting_year, booked_at::DATE, NULL, change
    FROM bookings JOIN valued_policies USING (policy_id)
),
later_quarters AS (
    SELECT *, unnest(generate_series(date_trunc('quarter', day), DATE '2025-10-01', INTERVAL 3 MONTH)) AS quarter_start
    FROM events
),
positions AS (
    SELECT *, (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS valued_at,
        sign(cents) * ((2 * abs(cents) * least(valued_at - day, 365) + 365) // 730) AS earned_cents
    FROM later_quarters
)
SELECT line_of_business, underwriting_year, valued_at, coalesce(sum(earned_cents), 0) / 100 AS earned_premium,
    coalesce(sum(change), 0)::DOUBLE AS incurred_loss, incurred_loss / nullif(earned_premium, 0) AS loss_ratio
FROM positions
GROUP BY line_of_business, underwriting_year, valued_at

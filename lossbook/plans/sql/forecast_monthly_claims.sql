WITH facts AS (
    SELECT line_of_business, inception_date + unnest(range(365))::INT AS day, n AS covered, 0 AS claimed
    FROM (SELECT line_of_business, inception_date, count(*) AS n FROM policies GROUP BY ALL)
    WHERE inception_date IS NOT NULL
    UNION ALL
    SELECT policies.line_of_business, loss_date, 0, 1
    FROM losses JOIN policies USING (policy_id) WHERE loss_date BETWEEN inception_date AND inception_date + 364
),
months AS (
    SELECT line_of_business, make_date(2026, month(day), 1) AS forecast_month, sum(claimed) AS claimed,
        sum(covered) FILTER (year(day) <= 2025) AS past, coalesce(sum(covered) FILTER (year(day) = 2026), 0) AS ahead
    FROM facts GROUP BY ALL
)
SELECT line_of_business, forecast_month, claimed / past AS daily_rate,
    daily_rate / nullif(sum(claimed) OVER line / sum(past) OVER line, 0) AS seasonal_factor,
    ahead::BIGINT AS exposure_days, daily_rate * ahead AS expected_claims
FROM months
WINDOW line AS (PARTITION BY line_of_business)

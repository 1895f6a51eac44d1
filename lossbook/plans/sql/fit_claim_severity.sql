WITH centred AS (
    SELECT line_of_business, cause_of_loss, loss_date - DATE '2025-12-31' AS day, ln(incurred_loss::DOUBLE) AS y,
        (day - avg(day) OVER cause) / 365 AS dt, y - avg(y) OVER cause AS dy
    FROM losses WHERE incurred_loss > 0
    WINDOW cause AS (PARTITION BY line_of_business, cause_of_loss)
),
sloped AS (
    SELECT *, coalesce(sum(dt * dy) OVER line / nullif(sum(dt * dt) OVER line, 0), 0) AS trend
    FROM centred WINDOW line AS (PARTITION BY line_of_business) QUALIFY count(*) OVER line >= 30
),
fitted AS (
    SELECT *, sqrt(avg((dy - trend * dt) ^ 2) OVER (PARTITION BY line_of_business)) AS sigma FROM sloped
)
SELECT line_of_business, cause_of_loss, count(*) AS claim_count, avg(y - trend * day / 365) AS mu,
    max(trend) AS trend, max(sigma) AS sigma
FROM fitted
GROUP BY line_of_business, cause_of_loss

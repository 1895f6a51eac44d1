WITH ages AS (
    SELECT DISTINCT line_of_business, loss_year, unnest(range(2026 - loss_year)) AS age FROM losses
),
triangle AS (
    SELECT a.*, coalesce(sum(change), 0) AS amount
    FROM ages a
    LEFT JOIN (SELECT line_of_business, loss_year, booked_at, change FROM losses JOIN bookings USING (claim_id)) b
        ON a.line_of_business IS NOT DISTINCT FROM b.line_of_business AND a.loss_year = b.loss_year
        AND year(booked_at) <= a.loss_year + age
    GROUP BY ALL
),
factors AS (
    SELECT a.line_of_business, a.age, coalesce(sum(b.amount) / nullif(sum(a.amount), 0), 1) AS factor
    FROM triangle a JOIN triangle b
        ON a.line_of_business IS NOT DISTINCT FROM b.line_of_business AND a.loss_year = b.loss_year AND b.age = a.age + 1
    GROUP BY ALL
)
SELECT t.line_of_business, loss_year, amount::DOUBLE AS latest_incurred,
    coalesce(product(factor), 1) AS factor_to_ultimate, amount * factor_to_ultimate AS ultimate_loss,
    ultimate_loss - amount AS ibnr
FROM triangle t LEFT JOIN factors f ON t.line_of_business IS NOT DISTINCT FROM f.line_of_business AND f.age >= t.age
WHERE loss_year + t.age = 2025
GROUP BY t.line_of_business, loss_year, amount

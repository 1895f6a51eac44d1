WITH amounts AS (
    SELECT line_of_business, earned_month AS day, twelfth AS premium, NULL AS loss FROM schedule
    UNION ALL
    SELECT line_of_business, loss_date, NULL, incurred_loss FROM losses
)
SELECT grain, date_trunc(grain, day)::DATE AS period_start, line_of_business,
    coalesce(sum(premium), 0)::DOUBLE AS earned_premium, coalesce(sum(loss), 0)::DOUBLE AS incurred_loss,
    coalesce(sum(loss), 0) / nullif(sum(premium), 0) AS loss_ratio
FROM (SELECT *, unnest(['month', 'quarter']) AS grain FROM amounts)
GROUP BY ALL

WITH amounts AS (
    SELECT line_of_business, earned_month AS month, sum(twelfth) AS premium, NULL AS loss FROM schedule GROUP BY 1, 2
    UNION ALL
    SELECT line_of_business, date_trunc('month', loss_date)::DATE, NULL, incurred_loss FROM losses
),
grid AS (
    SELECT line_of_business, unnest(generate_series(min(month), DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS end_month
    FROM amounts GROUP BY line_of_business
)
SELECT grid.line_of_business, end_month, coalesce(sum(premium), 0)::DOUBLE AS earned_premium,
    coalesce(sum(loss), 0)::DOUBLE AS incurred_loss, coalesce(sum(loss), 0) / nullif(sum(premium), 0) AS loss_ratio,
    coalesce(sum(loss) FILTER (loss < 250000), 0) / nullif(sum(premium), 0) AS attritional_ratio
FROM grid LEFT JOIN amounts ON amounts.line_of_business IS NOT DISTINCT FROM grid.line_of_business
    AND month BETWEEN end_month - INTERVAL 11 MONTH AND end_month
GROUP BY ALL

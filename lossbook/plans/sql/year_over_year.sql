WITH years AS (
    SELECT line_of_business, broker, underwriting_year, sum(incurred) / nullif(sum(earned), 0) AS loss_ratio
    FROM portfolio GROUP BY ALL
)
SELECT y.*, p.loss_ratio AS prior_loss_ratio, y.loss_ratio - p.loss_ratio AS ratio_change
FROM years y LEFT JOIN years p ON p.line_of_business IS NOT DISTINCT FROM y.line_of_business
    AND p.broker IS NOT DISTINCT FROM y.broker AND p.underwriting_year = y.underwriting_year - 1

WITH years AS (
    SELECT if(grouping(line_of_business) = 0, 'line', 'book') AS scope, line_of_business, underwriting_year,
        sum(incurred) / nullif(sum(earned), 0) AS loss_ratio, sum(claim_count) / count(*) AS frequency,
        sum(incurred) / nullif(sum(claim_count), 0) AS severity,
        (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expenses
    FROM portfolio GROUP BY underwriting_year, ROLLUP (line_of_business)
)
SELECT y.scope, y.line_of_business, y.underwriting_year, y.loss_ratio, p.loss_ratio AS prior_loss_ratio,
    target::DOUBLE AS target, y.frequency, y.severity, y.loss_ratio + y.expenses AS combined_ratio,
    round((100 * y.loss_ratio)::DECIMAL(36, 10), 1) || '%' AS loss_ratio_text
FROM years y
LEFT JOIN targets t ON t.line_of_business = y.line_of_business
LEFT JOIN years p ON p.scope = y.scope AND p.line_of_business IS NOT DISTINCT FROM y.line_of_business
    AND p.underwriting_year = y.underwriting_year - 1
WHERE y.underwriting_year = (SELECT max(underwriting_year) FROM years)

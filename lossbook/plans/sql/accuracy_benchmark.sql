SELECT 1 AS question, NULL::VARCHAR AS item, sum(incurred) / nullif(sum(earned), 0) AS answer FROM portfolio
UNION ALL
SELECT 2, line_of_business, sum(incurred) / nullif(sum(earned), 0) FROM portfolio GROUP BY line_of_business
UNION ALL
SELECT 3, NULL, sum(incurred) / nullif(sum(earned), 0)
    + (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0)
FROM portfolio WHERE underwriting_year = 2024
UNION ALL
SELECT 4, NULL, sum(incurred)::DOUBLE FROM portfolio WHERE line_of_business = 'Motor'
UNION ALL
SELECT 5, cause_of_loss, sum(incurred_loss) / count(*) FROM losses GROUP BY cause_of_loss
UNION ALL (
    SELECT 6, region, sum(incurred) / nullif(sum(earned), 0) AS ratio
    FROM regional_portfolio WHERE region IS NOT NULL
    GROUP BY region HAVING ratio IS NOT NULL ORDER BY ratio DESC, region LIMIT 1
)
UNION ALL
SELECT 7, NULL, count(*)::DOUBLE FROM regional_losses WHERE region = 'UK & Ireland'

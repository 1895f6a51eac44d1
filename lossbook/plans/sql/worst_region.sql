SELECT region, sum(100 * incurred) / sum(100 * earned) AS loss_ratio
FROM regional_portfolio
WHERE region IS NOT NULL
GROUP BY region
HAVING sum(earned) <> 0
ORDER BY loss_ratio DESC, region
LIMIT 1

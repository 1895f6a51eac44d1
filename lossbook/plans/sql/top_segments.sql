SELECT (row_number() OVER (
        ORDER BY sum(100 * incurred) / sum(100 * earned) DESC, line_of_business NULLS LAST, region NULLS LAST,
            broker NULLS LAST
    ))::INT AS position,
    line_of_business, region, broker, count(*) AS policy_count, sum(earned)::DOUBLE AS earned_premium,
    sum(incurred)::DOUBLE AS incurred_loss, sum(incurred) / sum(earned) AS loss_ratio
FROM regional_portfolio
GROUP BY line_of_business, region, broker
HAVING sum(earned) <> 0
QUALIFY position <= 10

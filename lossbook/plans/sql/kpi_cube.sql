SELECT grouping(line_of_business, region, underwriting_year, broker)::INT AS rolled_up,
    line_of_business, region, underwriting_year, broker, count(*) AS policy_count,
    count(DISTINCT customer_id) AS customer_count, sum(earned)::DOUBLE AS earned_premium,
    sum(incurred)::DOUBLE AS incurred_loss, sum(incurred) / nullif(sum(earned), 0) AS loss_ratio
FROM regional_portfolio
GROUP BY CUBE (line_of_business, region, underwriting_year, broker)
HAVING count(*) > 0

SELECT region, underwriting_year, sum(earned)::DOUBLE AS earned_premium, sum(incurred)::DOUBLE AS incurred_loss,
    sum(incurred) / nullif(sum(earned), 0) AS loss_ratio
FROM regional_portfolio
GROUP BY ALL

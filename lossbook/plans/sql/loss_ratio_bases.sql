SELECT line_of_business, underwriting_year, sum(incurred) / nullif(sum(earned), 0) AS loss_ratio,
    sum(paid) / nullif(sum(earned), 0) AS paid_ratio, sum(incurred - recovered) / nullif(sum(earned), 0) AS net_ratio,
    sum(incurred) / nullif(sum(written_premium), 0) AS written_ratio
FROM portfolio
GROUP BY ALL

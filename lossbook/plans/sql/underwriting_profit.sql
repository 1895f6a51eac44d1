SELECT broker, line_of_business, sum(incurred) / nullif(sum(earned), 0) AS loss_ratio,
    (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expense_ratio,
    loss_ratio + expense_ratio AS combined_ratio, combined_ratio::DECIMAL(36, 12) < 1 AS profitable
FROM portfolio
GROUP BY broker, line_of_business

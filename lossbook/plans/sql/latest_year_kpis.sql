SELECT underwriting_year, sum(earned)::DOUBLE AS earned_premium, sum(written_premium)::DOUBLE AS written_premium,
    sum(incurred)::DOUBLE AS incurred_loss, count(*) AS policy_count, sum(claim_count)::BIGINT AS claim_count,
    sum(incurred) / nullif(sum(earned), 0) AS loss_ratio,
    (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expense_ratio,
    loss_ratio + expense_ratio AS combined_ratio, sum(claim_count) / count(*) AS claim_frequency,
    sum(incurred) / nullif(sum(claim_count), 0) AS claim_severity
FROM portfolio
WHERE underwriting_year = (SELECT max(year(inception_date)) FROM policies)
GROUP BY underwriting_year

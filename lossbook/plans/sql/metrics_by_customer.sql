SELECT industry, segment, country, count(*) AS policy_count, sum(claim_count)::BIGINT AS claim_count,
    sum(earned)::DOUBLE AS earned_premium, sum(incurred)::DOUBLE AS incurred_loss,
    sum(incurred) / nullif(sum(earned), 0) AS loss_ratio,
    loss_ratio + (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS combined_ratio
FROM portfolio LEFT JOIN insureds USING (customer_id)
GROUP BY industry, segment, country

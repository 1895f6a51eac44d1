WITH facts AS (
    SELECT industry, segment, 1 AS customers FROM insureds
    UNION ALL BY NAME
    SELECT industry, segment, 1 AS policies, earned, incurred FROM portfolio JOIN insureds USING (customer_id)
    UNION ALL BY NAME
    SELECT industry, segment, incurred_loss, case_reserve, ((incurred_loss >= 250000) IS TRUE)::INT AS large
    FROM regional_losses JOIN insureds USING (customer_id)
)
SELECT industry, segment, count(customers) AS customer_count, count(policies) AS policy_count,
    sum(earned)::DOUBLE AS earned_premium, sum(incurred) / nullif(sum(earned), 0) AS loss_ratio,
    sum(case_reserve)::DOUBLE AS case_reserves, sum(large)::BIGINT AS large_loss_count,
    sum(case_reserve) / nullif(sum(incurred_loss), 0) AS open_reserve_ratio
FROM facts
GROUP BY industry, segment

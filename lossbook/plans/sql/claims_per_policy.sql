SELECT policy_id, count(*) AS claim_count, sum(paid_loss)::DOUBLE AS paid_loss, sum(case_reserve)::DOUBLE AS case_reserve,
    sum(incurred_loss)::DOUBLE AS incurred_loss, sum(recovery_amount)::DOUBLE AS recovery_amount
FROM losses
GROUP BY policy_id

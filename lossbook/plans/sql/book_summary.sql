SELECT (SELECT count(*) FROM insureds) AS customers, count(*) AS policies,
    (SELECT count(*) FROM losses) AS claims, (SELECT count(*) FROM schedule) AS premiums,
    sum(earned)::DOUBLE AS earned_premium, (SELECT sum(incurred_loss) FROM losses)::DOUBLE AS incurred_loss,
    (SELECT sum(incurred_loss) FROM losses) / nullif(sum(earned), 0) AS loss_ratio,
    (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expense_ratio,
    (SELECT sum(incurred_loss) FROM losses) / nullif(sum(earned), 0) + expense_ratio AS combined_ratio
FROM valued_policies

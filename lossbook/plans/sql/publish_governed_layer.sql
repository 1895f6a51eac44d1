SELECT line_of_business, round(losses::DECIMAL(36, 12), 3)::DOUBLE AS loss_ratio,
    round((losses + expenses)::DECIMAL(36, 12), 3)::DOUBLE AS combined_ratio,
    round(per_policy::DECIMAL(36, 12), 3)::DOUBLE AS frequency, round(per_claim::DECIMAL(36, 8), 0)::DOUBLE AS severity
FROM (
    SELECT line_of_business, coalesce(sum(incurred), 0) / nullif(sum(earned), 0) AS losses,
        (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expenses,
        coalesce(sum(n), 0) / count(*) AS per_policy, coalesce(sum(incurred), 0) / sum(n) AS per_claim
    FROM valued_policies LEFT JOIN (
        SELECT policy_id, count(*) AS n, sum(incurred_loss) AS incurred FROM calibrated_losses GROUP BY ALL
    ) USING (policy_id)
    GROUP BY ALL
)

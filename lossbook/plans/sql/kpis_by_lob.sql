SELECT line_of_business, round(losses::DECIMAL(36, 12), 3)::DOUBLE AS loss_ratio,
    round((losses + expenses)::DECIMAL(36, 12), 3)::DOUBLE AS combined_ratio,
    round(per_policy::DECIMAL(36, 12), 3)::DOUBLE AS frequency, round(per_claim::DECIMAL(36, 8), 0)::DOUBLE AS severity
FROM (
    SELECT line_of_business, sum(incurred) / nullif(sum(earned), 0) AS losses,
        (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expenses,
        sum(claim_count) / count(*) AS per_policy, sum(incurred) / nullif(sum(claim_count), 0) AS per_claim
    FROM portfolio GROUP BY ALL
)
ORDER BY loss_ratio DESC NULLS LAST, line_of_business NULLS LAST

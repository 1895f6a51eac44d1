SELECT round(losses::DECIMAL(36, 12), 4)::DOUBLE AS loss_ratio,
    round((losses + expenses)::DECIMAL(36, 12), 4)::DOUBLE AS combined_ratio, policies, claims
FROM (
    SELECT sum(incurred) / nullif(sum(earned), 0) AS losses,
        (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expenses,
        count(*) AS policies, coalesce(sum(claim_count), 0)::BIGINT AS claims
    FROM portfolio
)

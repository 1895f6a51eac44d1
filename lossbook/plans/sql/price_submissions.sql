WITH rated AS (
    SELECT DISTINCT *, written_premium::DECIMAL(28, 2) AS written,
        if(line_of_business IN ('Marine', 'Liability'), 0.175, 0.15) + coalesce(commission_adj, 0) AS commission,
        0.11 + coalesce(expense_adj, 0) AS expense
    FROM policy_submissions
)
SELECT policy_no, printf('POL-%07d', 2000000 + policy_no) AS policy_id,
    round(written * least(greatest(commission, 0.08), 0.25), 2)::DOUBLE AS commission_amount,
    round(written * least(greatest(expense, 0.06), 0.16), 2)::DOUBLE AS other_expense_amount,
    round(written * limit_multiple, 0)::DOUBLE AS sum_insured, round(written * deductible_rate, 0)::DOUBLE AS deductible
FROM rated

SELECT underwriting_year, round((losses + expenses)::DECIMAL(36, 12), 3)::DOUBLE AS combined_ratio
FROM (
    SELECT underwriting_year, sum(incurred) / nullif(sum(earned), 0) AS losses,
        (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expenses
    FROM portfolio WHERE underwriting_year = 2024 GROUP BY ALL
)

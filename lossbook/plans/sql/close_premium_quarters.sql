WITH positions AS (
    SELECT *, (DATE '2021-01-01' + to_months(3 * n::INT + 3))::DATE - 1 AS quarter_end,
        (DATE '2021-01-01' + to_months(3 * n::INT))::DATE - 1 AS previous_end,
        [coalesce(sign(cents) * ((2 * abs(cents) * least(greatest(day - inception_date, 0), 365) + 365) // 730), 0)
            FOR day IN [previous_end, quarter_end]] AS earned_cents
    FROM (SELECT line_of_business, inception_date, cents, unnest(range(20)) AS n FROM valued_policies)
)
SELECT quarter_end, line_of_business, coalesce(sum(cents), 0) / 100 AS written_to_date,
    sum(earned_cents[2]) / 100 AS earned_to_date,
    sum(coalesce(cents, 0) - earned_cents[2]) / 100 AS unearned_premium,
    sum(earned_cents[2] - earned_cents[1]) / 100 AS earned_in_quarter,
    count(*) FILTER (inception_date + 365 >= quarter_end) AS unexpired_policies
FROM positions
WHERE inception_date <= quarter_end
GROUP BY ALL

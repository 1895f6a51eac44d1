WITH latest AS (
    SELECT max(underwriting_year) AS this_year FROM portfolio
),
years AS (
    SELECT turn, if(turn = 3, line_of_business, region) AS item, this_year - underwriting_year AS back,
        sum(claim_count) / count(*) AS f, coalesce(sum(incurred) / nullif(sum(claim_count), 0), 0) AS s,
        sum(earned) / count(*) AS p
    FROM regional_portfolio, latest, (VALUES (3), (4)) turns (turn) GROUP BY ALL HAVING sum(earned) <> 0
),
moves AS (
    SELECT y.turn, y.item, [(y.f - x.f) * x.s / x.p, y.f * (y.s - x.s) / x.p, y.f * y.s * (1 / y.p - 1 / x.p)] AS effects
    FROM years y JOIN years x ON x.turn = y.turn AND x.item IS NOT DISTINCT FROM y.item AND y.back = 0 AND x.back = 1
),
book AS (
    SELECT sum(incurred) / nullif(sum(earned), 0)
        + (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS combined
    FROM portfolio HAVING count(*) > 0
)
SELECT 1 AS turn, 'loss_ratio' AS measure, underwriting_year::VARCHAR AS item,
    sum(incurred) / nullif(sum(earned), 0) AS answer, NULL::VARCHAR AS verdict
FROM portfolio, latest WHERE underwriting_year >= this_year - 1 GROUP BY underwriting_year
UNION ALL
SELECT 2, 'loss_ratio', line_of_business, sum(incurred) / nullif(sum(earned), 0), NULL FROM portfolio GROUP BY 3
UNION ALL
SELECT turn, unnest(['frequency_effect', 'severity_effect', 'premium_effect']), item, unnest(effects),
    if(abs(effects[1]) >= abs(effects[2]) * (1 - 1e-12), 'frequency', 'severity')
FROM moves
UNION ALL
SELECT 5, 'combined_ratio', NULL, combined, NULL FROM book
UNION ALL
SELECT 6, 'combined_ratio', NULL, combined, CASE WHEN combined < 1 THEN 'profit' WHEN combined >= 1 THEN 'loss' END FROM book

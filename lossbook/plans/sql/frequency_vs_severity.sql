WITH years AS (
    SELECT line_of_business, underwriting_year, sum(claim_count) / count(*) AS f,
        coalesce(sum(incurred) / nullif(sum(claim_count), 0), 0) AS s, sum(earned) / count(*) AS p
    FROM portfolio GROUP BY ALL HAVING sum(earned) <> 0
)
SELECT y.line_of_business, y.underwriting_year, (y.f - x.f) * x.s / x.p AS frequency_effect,
    y.f * (y.s - x.s) / x.p AS severity_effect, y.f * y.s * (1 / y.p - 1 / x.p) AS premium_effect,
    y.f * y.s / y.p - x.f * x.s / x.p AS ratio_change,
    if(abs(frequency_effect) >= abs(severity_effect) * (1 - 1e-12), 'frequency', 'severity') AS driver
FROM years y JOIN years x
    ON x.line_of_business IS NOT DISTINCT FROM y.line_of_business AND x.underwriting_year = y.underwriting_year - 1

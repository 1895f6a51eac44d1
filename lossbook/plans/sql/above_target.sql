SELECT underwriting_year, line_of_business, ratio::DOUBLE AS loss_ratio, target::DOUBLE AS target,
    (ratio - target)::DOUBLE AS gap,
    (rank() OVER (PARTITION BY underwriting_year ORDER BY ratio - target DESC))::INT AS gap_rank
FROM (
    SELECT underwriting_year, line_of_business,
        round((sum(incurred) / nullif(sum(earned), 0))::DECIMAL(36, 12), 4) AS ratio
    FROM portfolio WHERE inception_date IS NOT NULL GROUP BY ALL
) JOIN targets USING (line_of_business)
WHERE ratio > target

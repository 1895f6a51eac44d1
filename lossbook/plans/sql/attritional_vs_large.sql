SELECT line_of_business, underwriting_year, sum(earned)::DOUBLE AS earned_premium,
    coalesce(sum(n), 0)::BIGINT AS large_loss_count, coalesce(sum(big), 0)::DOUBLE AS large_incurred,
    coalesce(sum(small), 0)::DOUBLE AS attritional_incurred,
    coalesce(sum(small), 0) / nullif(sum(earned), 0) AS attritional_ratio,
    sum(incurred) / nullif(sum(earned), 0) AS loss_ratio
FROM portfolio LEFT JOIN (
    SELECT policy_id, count(*) FILTER (incurred_loss >= 250000) AS n,
        sum(incurred_loss) FILTER (incurred_loss >= 250000) AS big,
        sum(incurred_loss) FILTER (incurred_loss < 250000) AS small
    FROM losses GROUP BY ALL
) USING (policy_id)
GROUP BY ALL

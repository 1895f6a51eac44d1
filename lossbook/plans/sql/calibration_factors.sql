SELECT line_of_business, sum(earned)::DOUBLE AS earned_premium, sum(incurred)::DOUBLE AS incurred_loss,
    target::DOUBLE AS target, coalesce(target * sum(earned) / nullif(sum(incurred), 0), 1) AS factor
FROM (
    SELECT line_of_business, earned, NULL AS incurred FROM valued_policies
    UNION ALL
    SELECT line_of_business, NULL, incurred_loss FROM losses
) LEFT JOIN targets USING (line_of_business)
GROUP BY line_of_business, target

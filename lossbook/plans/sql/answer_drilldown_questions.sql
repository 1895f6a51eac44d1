WITH covers AS (
    SELECT regional_portfolio.*, industry, segment, coalesce(large, 0) AS large
    FROM regional_portfolio LEFT JOIN insureds USING (customer_id)
    LEFT JOIN (SELECT policy_id, sum(incurred_loss) AS large FROM losses WHERE incurred_loss >= 250000 GROUP BY 1)
        USING (policy_id)
),
placed AS (
    SELECT losses.*, broker, segment FROM losses LEFT JOIN covers USING (policy_id)
),
answers (question, item, answer) AS (
    SELECT 1, industry, sum(incurred) / nullif(sum(earned), 0) FROM covers GROUP BY industry
    UNION ALL
    SELECT 2, country, sum(incurred) / nullif(sum(earned), 0)
        + (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0)
    FROM covers WHERE segment = 'Corporate' GROUP BY country
    UNION ALL
    SELECT 3, product, sum(incurred - large) / nullif(sum(earned), 0) FROM covers GROUP BY product
    UNION ALL
    SELECT 4, region, sum(incurred) / nullif(sum(earned), 0)
    FROM covers WHERE line_of_business IS DISTINCT FROM 'Motor' GROUP BY region
    UNION ALL
    SELECT 5, NULL, sum(incurred_loss) FROM placed WHERE incurred_loss >= 250000 HAVING count(*) > 0
    UNION ALL
    SELECT 6, broker, sum(case_reserve) FROM placed GROUP BY broker
    UNION ALL
    SELECT 7, segment, sum(paid_loss) FROM placed WHERE (incurred_loss >= 250000) IS NOT TRUE GROUP BY segment
)
SELECT asked::INT AS question, if(answers.question IS NULL, 'refused', 'answered') AS status, item, answer
FROM range(1, 9) questions (asked) LEFT JOIN answers ON answers.question = asked

WITH quarter_amounts AS (
    SELECT policy_id, twelfth AS premium, NULL AS loss FROM schedule WHERE earned_month >= DATE '2025-10-01'
    UNION ALL
    SELECT policy_id, NULL, incurred_loss FROM losses WHERE loss_date >= DATE '2025-10-01'
),
segments AS (
    SELECT line_of_business, region, coalesce(sum(premium), 0) AS earned, coalesce(sum(loss), 0) AS incurred,
        round((incurred / nullif(earned, 0))::DECIMAL(36, 12), 4) AS own,
        round((sum(incurred) OVER () / nullif(sum(earned) OVER (), 0))::DECIMAL(36, 12), 4) AS book
    FROM quarter_amounts JOIN policies USING (policy_id) LEFT JOIN customer_regions USING (customer_id)
    GROUP BY line_of_business, region
),
latest_lines AS (
    SELECT line_of_business, round((sum(incurred) / nullif(sum(earned), 0))::DECIMAL(36, 12), 4) AS own
    FROM portfolio WHERE underwriting_year = (SELECT max(underwriting_year) FROM portfolio) GROUP BY ALL
),
march_amounts AS (
    SELECT line_of_business, twelfth AS premium, NULL AS loss FROM schedule WHERE earned_month = DATE '2025-03-01'
    UNION ALL
    SELECT line_of_business, NULL, incurred_loss FROM losses WHERE date_trunc('month', loss_date) = DATE '2025-03-01'
),
answers (question, item, second_item, answer, gap) AS (
    SELECT 1, line_of_business, region, own::DOUBLE, NULL
    FROM segments LEFT JOIN targets USING (line_of_business) WHERE earned > 0 AND (own > target OR own > book)
    UNION ALL
    SELECT 2, line_of_business, NULL, own, own - target
    FROM latest_lines JOIN targets USING (line_of_business) WHERE own > target
    UNION ALL
    SELECT 3, line_of_business, NULL, coalesce(sum(loss), 0) / nullif(sum(premium), 0), NULL
    FROM march_amounts GROUP BY line_of_business
    UNION ALL
    SELECT 4, policy_status, NULL, sum(earned), NULL FROM valued_policies GROUP BY policy_status
    UNION ALL
    SELECT 5, strftime(loss_date, '%Y-%m-01'), (incurred_loss >= 250000)::VARCHAR, sum(incurred_loss), NULL
    FROM losses GROUP BY 2, 3
)
SELECT question, item, second_item, answer,
    if(answer IS NULL, NULL, rank() OVER (PARTITION BY question ORDER BY coalesce(gap, answer) DESC))::INT AS position
FROM answers

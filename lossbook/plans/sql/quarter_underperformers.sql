WITH amounts AS (
    SELECT policy_id, twelfth AS premium, NULL AS loss FROM schedule WHERE earned_month >= DATE '2025-10-01'
    UNION ALL
    SELECT policy_id, NULL, incurred_loss FROM losses WHERE loss_date >= DATE '2025-10-01'
),
segments AS (
    SELECT line_of_business, region, coalesce(sum(premium), 0) AS earned, coalesce(sum(loss), 0) AS incurred,
        round((incurred / nullif(earned, 0))::DECIMAL(36, 12), 4) AS own,
        round((sum(incurred) OVER () / nullif(sum(earned) OVER (), 0))::DECIMAL(36, 12), 4) AS book
    FROM amounts JOIN policies USING (policy_id) LEFT JOIN customer_regions USING (customer_id)
    GROUP BY line_of_business, region
)
SELECT line_of_business, region, earned::DOUBLE AS earned_premium, incurred::DOUBLE AS incurred_loss,
    own::DOUBLE AS loss_ratio, book::DOUBLE AS book_loss_ratio, target::DOUBLE AS target,
    CASE WHEN own > target AND own > book THEN 'both' WHEN own > target THEN 'target' ELSE 'book' END AS reason
FROM segments LEFT JOIN targets USING (line_of_business)
WHERE earned > 0 AND (own > target OR own > book)

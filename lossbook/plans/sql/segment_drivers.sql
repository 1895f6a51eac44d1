WITH memberships AS (
    SELECT unnest(['line_of_business', 'region', 'broker']) AS dimension,
        unnest([line_of_business, region, broker]) AS segment, incurred, earned
    FROM regional_portfolio
)
SELECT dimension, segment, sum(100 * incurred) / nullif(sum(100 * earned), 0) AS loss_ratio,
    (SELECT sum(incurred) / nullif(sum(earned), 0) FROM portfolio) AS book_loss_ratio,
    sum(incurred) / (SELECT nullif(sum(incurred), 0) FROM portfolio) AS loss_share,
    CASE WHEN loss_ratio IS NOT NULL THEN rank() OVER (PARTITION BY dimension ORDER BY loss_ratio DESC NULLS LAST)
    END::INT AS ratio_rank
FROM memberships
GROUP BY dimension, segment

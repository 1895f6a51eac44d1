-- On a new schema, where nothing has been certified yet.
WITH profiles (asset, asset_type, row_count, latest_date) AS (
    SELECT 'customers', 'table', count(*), max(customer_since) FROM insureds
    UNION ALL SELECT 'policies', 'table', count(*), max(inception_date) FROM policies
    UNION ALL SELECT 'claims', 'table', count(*), max(loss_date) FROM losses
    UNION ALL SELECT 'premiums', 'table', count(*), max(earned_month) FROM schedule
    UNION ALL SELECT 'mv_portfolio', 'metric_view', count(*), max(inception_date) FROM policies
    UNION ALL SELECT 'mv_claims', 'metric_view', count(*), max(loss_date) FROM losses
),
links AS (
    SELECT term, split_part(split_part(unnest(string_split(linked_asset, ' / ')), '.', 3), ' ', 1) AS asset FROM glossary
)
SELECT asset, asset_type, 'Insurance' AS domain, row_count, latest_date,
    (DATE '2025-12-31' - latest_date)::INT AS days_behind, count(DISTINCT term) AS glossary_terms, false AS certified,
    true AS documented
FROM profiles LEFT JOIN links USING (asset)
GROUP BY ALL

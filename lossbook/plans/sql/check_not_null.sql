WITH cells (table_name, column_name, value) AS (
    SELECT 'insureds', 'customer_id', customer_id FROM insureds
    UNION ALL SELECT 'policies', unnest(['policy_id', 'customer_id']), unnest([policy_id, customer_id]) FROM policies
    UNION ALL SELECT 'claims', unnest(['claim_id', 'policy_id']), unnest([claim_id, policy_id]) FROM claims
    UNION ALL SELECT 'claim_movements', 'policy_id', policy_id FROM claim_movements
    UNION ALL
    SELECT 'policy_feed', unnest(['policy_id', 'customer_id']), unnest([policy_id, customer_id]) FROM policy_feed
),
key_columns (table_name, column_name) AS (
    VALUES ('insureds', 'customer_id'), ('policies', 'policy_id'), ('policies', 'customer_id'),
        ('claims', 'claim_id'), ('claims', 'policy_id'), ('claim_movements', 'policy_id'),
        ('policy_feed', 'policy_id'), ('policy_feed', 'customer_id')
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count, null_count = 0 AS passed
FROM key_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name

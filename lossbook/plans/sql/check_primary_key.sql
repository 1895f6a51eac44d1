SELECT * FROM (
    SELECT 'insureds' AS table_name, customer_id AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM insureds t GROUP BY customer_id
    UNION ALL
    SELECT 'policies', policy_id, count(*), count(DISTINCT t) FROM policies t GROUP BY policy_id
    UNION ALL
    SELECT 'policy_feed', policy_id, count(*), count(DISTINCT t) FROM policy_feed t GROUP BY policy_id
    UNION ALL
    SELECT 'claim_movements', movement_id::VARCHAR, count(*), count(DISTINCT t)
    FROM claim_movements t GROUP BY movement_id
)
WHERE key_value IS NOT NULL AND row_count > 1

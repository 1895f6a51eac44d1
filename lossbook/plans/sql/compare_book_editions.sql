WITH cells AS (
    SELECT 'policies' AS table_name, * FROM (
        SELECT side, policy_id AS row_key, written_premium::DOUBLE AS amount, COLUMNS(* EXCLUDE (side, policy_id))::VARCHAR
        FROM (SELECT 'old' AS side, * FROM policies UNION ALL BY NAME SELECT 'new' AS side, * FROM merged_policies)
    ) UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (side, row_key, amount))))
    UNION ALL
    SELECT 'claims', * FROM (
        SELECT side, claim_id AS row_key, incurred_loss::DOUBLE AS amount,
            COLUMNS('policy_id|claim_status|paid_loss|case_reserve|incurred_loss|recovery_amount')::VARCHAR
        FROM (SELECT 'old' AS side, * FROM claims UNION ALL BY NAME SELECT 'new' AS side, * FROM rolled_claims)
    ) UNPIVOT INCLUDE NULLS (content FOR field IN (COLUMNS(* EXCLUDE (side, row_key, amount))))
)
SELECT table_name, row_key,
    CASE WHEN count(o.side) = 0 THEN 'added' WHEN count(n.side) = 0 THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN string_agg(field, ',' ORDER BY field) END AS changed_columns,
    max(o.amount) AS old_amount, max(n.amount) AS new_amount
FROM (SELECT * FROM cells WHERE side = 'old') o FULL JOIN (SELECT * FROM cells WHERE side = 'new') n
    USING (table_name, row_key, field)
WHERE o.side IS NULL OR n.side IS NULL OR o.content IS DISTINCT FROM n.content
GROUP BY table_name, row_key

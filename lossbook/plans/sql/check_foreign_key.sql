SELECT 'claims' AS child_table, policy_id AS missing_key, 'policies' AS parent_table, count(*) AS row_count
FROM claims ANTI JOIN policies USING (policy_id) WHERE policy_id IS NOT NULL GROUP BY policy_id
UNION ALL
SELECT 'policies', customer_id, 'insureds', count(*)
FROM policies ANTI JOIN insureds USING (customer_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'claim_movements', claim_id, 'claims', count(*)
FROM claim_movements ANTI JOIN claims USING (claim_id) GROUP BY claim_id

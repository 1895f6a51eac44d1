WITH covered AS (
    SELECT claim_id, policy_id, (loss_date - inception_date)::INT AS days_from_inception,
        claims.line_of_business IS DISTINCT FROM policies.line_of_business AS differs
    FROM claims JOIN policies USING (policy_id)
)
SELECT claim_id, 'before_cover' AS problem, policy_id, days_from_inception FROM covered WHERE days_from_inception < 0
UNION ALL
SELECT claim_id, 'after_cover', policy_id, days_from_inception FROM covered WHERE days_from_inception >= 365
UNION ALL
SELECT claim_id, 'line_differs', policy_id, days_from_inception FROM covered WHERE differs

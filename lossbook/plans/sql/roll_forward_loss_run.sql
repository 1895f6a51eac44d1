WITH later AS (
    SELECT claim_id, coalesce(sum(paid_change), 0) AS paid, coalesce(sum(reserve_change), 0) AS reserved,
        coalesce(sum(recovery_change), 0) AS recovered,
        last(claim_status ORDER BY booked_at, movement_id) FILTER (claim_status IS NOT NULL) AS status,
        last(policy_id ORDER BY booked_at, movement_id) FILTER (policy_id IS NOT NULL) AS policy
    FROM bookings WHERE booked_at >= TIMESTAMP '2026-02-01' GROUP BY claim_id
)
SELECT claim_id, policy_id, claim_status, paid_loss::DOUBLE AS paid_loss, case_reserve::DOUBLE AS case_reserve,
    incurred_loss::DOUBLE AS incurred_loss, recovery_amount::DOUBLE AS recovery_amount, 'kept' AS outcome
FROM claims ANTI JOIN later USING (claim_id)
UNION ALL
SELECT claim_id, if(claims.claim_id IS NULL, policy, policy_id), coalesce(status, claim_status),
    coalesce(paid_loss, 0) + paid, coalesce(case_reserve, 0) + reserved, coalesce(incurred_loss, 0) + paid + reserved,
    coalesce(recovery_amount, 0) + recovered, if(claims.claim_id IS NULL, 'inserted', 'updated')
FROM later LEFT JOIN claims USING (claim_id)

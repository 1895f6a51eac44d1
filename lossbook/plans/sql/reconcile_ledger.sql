WITH gaps AS (
    SELECT claim_id, claims.claim_id IS NULL AS no_claim, b.claim_id IS NULL AS no_movements,
        coalesce(paid_loss, 0) - coalesce(p, 0) AS paid, coalesce(case_reserve, 0) - coalesce(c, 0) AS reserved,
        coalesce(recovery_amount, 0) - coalesce(r, 0) AS recovered
    FROM claims FULL JOIN (
        SELECT claim_id, sum(paid_change) AS p, sum(reserve_change) AS c, sum(recovery_change) AS r
        FROM bookings WHERE booked_at < TIMESTAMP '2026-02-01' GROUP BY ALL
    ) b USING (claim_id)
)
SELECT claim_id, CASE WHEN no_movements THEN 'no_movements' WHEN no_claim THEN 'no_claim' ELSE 'amounts' END AS problem,
    paid::DOUBLE AS paid_gap, reserved::DOUBLE AS reserve_gap, recovered::DOUBLE AS recovery_gap
FROM gaps
WHERE no_claim OR no_movements OR greatest(abs(paid), abs(reserved), abs(recovered)) > 0.01

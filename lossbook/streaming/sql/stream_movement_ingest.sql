SELECT date_trunc('month', booked_at)::DATE AS booked_month,
    if(policies.policy_id IS NULL, 'quarantined', 'accepted') AS destination, count(*) AS movement_count,
    count(DISTINCT claim_id) AS claim_count, coalesce(sum(b.paid_change), 0)::DOUBLE AS paid_change,
    coalesce(sum(b.reserve_change), 0)::DOUBLE AS reserve_change,
    coalesce(sum(b.recovery_change), 0)::DOUBLE AS recovery_change
FROM bookings b LEFT JOIN policies ON policies.policy_id = b.policy_id
GROUP BY ALL

SELECT claim_id,
    last(policy_id ORDER BY booked_at, movement_id) FILTER (policy_id IS NOT NULL) AS policy_id,
    last(claim_status ORDER BY booked_at, movement_id) FILTER (claim_status IS NOT NULL) AS claim_status,
    coalesce(sum(paid_change), 0)::DOUBLE AS paid_loss, coalesce(sum(reserve_change), 0)::DOUBLE AS case_reserve,
    sum(change)::DOUBLE AS incurred_loss, coalesce(sum(recovery_change), 0)::DOUBLE AS recovery_amount
FROM bookings
WHERE booked_at::DATE <= DATE '2025-12-31'
GROUP BY claim_id

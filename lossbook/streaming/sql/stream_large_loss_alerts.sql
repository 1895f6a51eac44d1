SELECT claim_id, movement_id, policy_id, booked_at, reached::DOUBLE AS incurred_at_alert, total::DOUBLE AS current_incurred
FROM (
    SELECT *, sum(change) OVER (PARTITION BY claim_id ORDER BY booked_at, movement_id) AS reached,
        sum(change) OVER (PARTITION BY claim_id) AS total
    FROM bookings
)
WHERE reached >= 250000
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY booked_at, movement_id) = 1

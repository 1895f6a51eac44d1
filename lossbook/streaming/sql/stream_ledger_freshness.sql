SELECT booked_at::DATE AS booked_day, count(*) AS movement_count, count(*) FILTER (late) AS late_count,
    count(*) FILTER (received_at < booked_at) AS early_count, sum(if(late, change, 0))::DOUBLE AS late_incurred,
    max(received_at) AS complete_at
FROM (SELECT *, received_at > booked_at + INTERVAL 24 HOUR AS late FROM bookings)
GROUP BY ALL

SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(nullif(grain, 'all'), booked_at)::DATE END AS period_start,
    count(DISTINCT policy_id) AS policy_count
FROM (SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain FROM bookings WHERE policy_id IS NOT NULL)
GROUP BY grain, period_start

WITH RECURSIVE weather AS (
    SELECT * FROM regional_losses
    WHERE region IS NOT NULL AND cause_of_loss IN ('River Flood', 'Windstorm', 'Hail/Ice', 'Rough Seas')
),
starts AS (
    SELECT region, min(loss_date) AS event_start FROM weather GROUP BY region
    UNION ALL
    SELECT region, min(loss_date) FROM starts JOIN weather USING (region)
    WHERE loss_date > event_start + 2 GROUP BY region
)
SELECT region, event_start, max(loss_date) AS event_end, count(*) AS claim_count,
    count(DISTINCT policy_id) AS policy_count, coalesce(sum(incurred_loss), 0)::DOUBLE AS incurred_loss,
    coalesce(sum(incurred_loss), 0) >= 250000 AS large_event
FROM starts JOIN weather USING (region)
WHERE loss_date BETWEEN event_start AND event_start + 2
GROUP BY region, event_start

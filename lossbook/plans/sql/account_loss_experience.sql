SELECT customer_id, count(policy_id) AS policy_count, coalesce(sum(claim_count), 0)::BIGINT AS claim_count,
    coalesce(sum(still_open), 0)::BIGINT AS open_claims, coalesce(sum(earned), 0)::DOUBLE AS earned_premium,
    coalesce(sum(incurred), 0)::DOUBLE AS incurred_loss, sum(incurred) / nullif(sum(earned), 0) AS loss_ratio,
    max(latest) AS last_loss_date
FROM insureds
LEFT JOIN portfolio USING (customer_id)
LEFT JOIN (
    SELECT policy_id, count(*) FILTER (claim_status = 'Open') AS still_open, max(loss_date) AS latest
    FROM losses GROUP BY ALL
) USING (policy_id)
GROUP BY customer_id

SELECT coalesce(nullif(broker, ''), '(none)') AS broker, count(*) AS claim_count,
    coalesce(sum(paid_loss), 0)::DOUBLE AS paid_loss, coalesce(sum(case_reserve), 0)::DOUBLE AS case_reserve,
    coalesce(sum(incurred_loss), 0)::DOUBLE AS incurred_loss,
    coalesce(sum(recovery_amount), 0)::DOUBLE AS recovery_amount,
    coalesce(sum(length(loss_note)), 0)::BIGINT AS note_chars
FROM losses LEFT JOIN policies USING (policy_id)
WHERE claim_status = 'Open'
GROUP BY 1

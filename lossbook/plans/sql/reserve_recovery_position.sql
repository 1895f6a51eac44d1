SELECT loss_year, cause_of_loss, count(*) AS claim_count, sum(l.incurred_loss)::DOUBLE AS incurred_loss,
    sum(l.paid_loss)::DOUBLE AS paid_loss, sum(l.case_reserve)::DOUBLE AS case_reserves,
    sum(l.recovery_amount)::DOUBLE AS recovery_amount,
    sum(l.incurred_loss - l.recovery_amount)::DOUBLE AS net_incurred_loss,
    sum(l.case_reserve) / nullif(sum(l.incurred_loss), 0) AS open_reserve_ratio
FROM losses l
GROUP BY ALL

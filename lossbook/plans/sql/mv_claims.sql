SELECT line_of_business, region, cause_of_loss, claim_status, l.incurred_loss >= 250000 AS large_loss, loss_year,
    date_trunc('month', loss_date)::DATE AS loss_month, sum(l.incurred_loss)::DOUBLE AS incurred_loss,
    sum(l.paid_loss)::DOUBLE AS paid_loss, sum(l.case_reserve)::DOUBLE AS case_reserves,
    sum(l.recovery_amount)::DOUBLE AS recovery_amount,
    sum(l.incurred_loss - l.recovery_amount)::DOUBLE AS net_incurred_loss, count(*) AS claim_count,
    count(*) FILTER (l.incurred_loss >= 250000) AS large_loss_count, sum(l.incurred_loss) / count(*) AS average_severity,
    sum(l.case_reserve) / nullif(sum(l.incurred_loss), 0) AS open_reserve_ratio
FROM regional_losses l
GROUP BY ALL

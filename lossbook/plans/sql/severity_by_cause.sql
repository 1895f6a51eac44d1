SELECT cause_of_loss, count(*) AS claim_count, count(*) FILTER (l.incurred_loss >= 250000) AS large_loss_count,
    sum(l.incurred_loss)::DOUBLE AS incurred_loss, sum(l.incurred_loss) / count(*) AS average_severity
FROM losses l
GROUP BY ALL

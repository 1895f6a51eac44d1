SELECT line_of_business, loss_year,
    (row_number() OVER (cohort ORDER BY losses.incurred_loss DESC, claim_id))::INT AS position,
    claim_id, policy_id, cause_of_loss, incurred_loss::DOUBLE AS incurred_loss,
    incurred_loss / nullif(sum(incurred_loss) OVER cohort, 0) AS loss_share
FROM losses
WHERE incurred_loss IS NOT NULL
WINDOW cohort AS (PARTITION BY line_of_business, loss_year)
QUALIFY position <= 10

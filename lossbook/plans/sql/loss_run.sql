SELECT claim_id, policy_id, region, country, line_of_business, loss_date, report_date, cause_of_loss, claim_status,
    paid_loss::DOUBLE AS paid_loss, case_reserve::DOUBLE AS case_reserve, incurred_loss::DOUBLE AS incurred_loss,
    recovery_amount::DOUBLE AS recovery_amount
FROM regional_losses
WHERE claim_status = 'Open'

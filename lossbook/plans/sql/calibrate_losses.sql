SELECT claim_id, line_of_business, paid_loss::DOUBLE AS paid_loss, case_reserve::DOUBLE AS case_reserve,
    incurred_loss::DOUBLE AS incurred_loss, recovery_amount::DOUBLE AS recovery_amount,
    (incurred_loss - recovery_amount)::DOUBLE AS net_incurred_loss, incurred_loss >= 250000 AS large_loss_flag
FROM calibrated_losses

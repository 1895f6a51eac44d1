SELECT claim_id, policy_id, customer_id, country, region,
    (incurred_loss - recovery_amount)::DOUBLE AS net_incurred_loss, incurred_loss >= 250000 AS large_loss_flag
FROM regional_losses

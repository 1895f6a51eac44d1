SELECT claim_id, month(loss_date)::INT AS month_no,
    [1.15, 1.10, 1.0, 0.95, 0.9, 0.95, 1.0, 1.05, 1.0, 1.05, 1.2, 1.25][month_no]::DOUBLE AS seasonal_factor,
    seasonal_factor / 1.25 AS seasonal_weight
FROM losses

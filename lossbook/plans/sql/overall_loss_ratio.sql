SELECT round((sum(incurred) / nullif(sum(earned), 0))::DECIMAL(36, 12), 3)::DOUBLE AS overall_loss_ratio FROM portfolio

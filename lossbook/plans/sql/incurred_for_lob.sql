SELECT line_of_business, sum(claim_count)::BIGINT AS claim_count, sum(incurred)::DOUBLE AS incurred_loss
FROM portfolio
WHERE line_of_business = 'Motor'
GROUP BY ALL

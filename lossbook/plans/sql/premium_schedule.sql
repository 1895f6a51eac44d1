SELECT policy_id, earned_month, line_of_business, region, twelfth::DOUBLE AS earned_premium_month
FROM schedule LEFT JOIN customer_regions USING (customer_id)

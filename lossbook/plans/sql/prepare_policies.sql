SELECT policy_id, underwriting_year, inception_date + 365 AS expiry_date, earned::DOUBLE AS earned_premium,
    policy_status, country, region, c.customer_id IS NULL AS unknown_customer
FROM valued_policies p LEFT JOIN customer_regions c ON c.customer_id = p.customer_id

SELECT earned_month, line_of_business, region, count(*) AS policy_count, sum(twelfth)::DOUBLE AS earned_premium
FROM schedule LEFT JOIN customer_regions USING (customer_id)
GROUP BY ALL

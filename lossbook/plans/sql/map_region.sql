SELECT customer_id, insureds.country, region, country_regions.country IS NULL AS unknown_country
FROM insureds LEFT JOIN country_regions ON country_regions.country = insureds.country

WITH amended AS (
    SELECT *, year(inception_date)::INT AS underwriting_year, (written_premium::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        CASE WHEN inception_date IS NOT NULL THEN least(greatest(DATE '2025-12-31' - inception_date, 0), 365) END AS days,
        sign(cents) * ((2 * abs(cents) * days + 365) // 730)::DECIMAL(30) * 0.01 AS earned
    FROM merged_policies
    LEFT JOIN customer_regions USING (customer_id)
    LEFT JOIN (SELECT policy_id, count(*) AS n, sum(incurred_loss) AS i FROM losses GROUP BY policy_id) USING (policy_id)
)
SELECT line_of_business, region, underwriting_year, count(*) AS policy_count, coalesce(sum(n), 0)::BIGINT AS claim_count,
    sum(earned)::DOUBLE AS earned_premium, coalesce(sum(i), 0)::DOUBLE AS incurred_loss,
    incurred_loss / nullif(earned_premium, 0) AS loss_ratio
FROM amended
GROUP BY line_of_business, region, underwriting_year

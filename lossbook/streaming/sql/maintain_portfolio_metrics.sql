WITH final_policies AS (
    SELECT *, year(inception_date)::INT AS underwriting_year, (written_premium::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        CASE WHEN inception_date IS NOT NULL THEN least(greatest(DATE '2026-04-30' - inception_date, 0), 365) END AS days,
        sign(cents) * ((2 * abs(cents) * days + 365) // 730)::DECIMAL(30) * 0.01 AS earned,
        CASE WHEN cancelled THEN 'Cancelled' WHEN inception_date + 365 < DATE '2026-04-30' THEN 'Expired'
            ELSE 'Active' END AS policy_status
    FROM merged_policies LEFT JOIN customer_regions USING (customer_id)
),
final_losses AS (
    SELECT policy_id, count(*) AS n, sum(incurred_loss) AS incurred
    FROM rolled_claims WHERE inserted OR loss_date <= DATE '2026-04-30' GROUP BY policy_id
)
SELECT line_of_business, region, underwriting_year, broker, policy_status, sum(earned)::DOUBLE AS earned_premium,
    sum(written_premium)::DOUBLE AS written_premium, coalesce(sum(incurred), 0)::DOUBLE AS incurred_loss,
    count(*) AS policy_count, coalesce(sum(n), 0)::BIGINT AS claim_count,
    incurred_loss / nullif(earned_premium, 0) AS loss_ratio,
    (sum(commission_amount) + sum(other_expense_amount)) / nullif(sum(written_premium), 0) AS expense_ratio,
    loss_ratio + expense_ratio AS combined_ratio, claim_count / policy_count AS claim_frequency,
    incurred_loss / nullif(claim_count, 0) AS claim_severity
FROM final_policies LEFT JOIN final_losses USING (policy_id)
GROUP BY line_of_business, region, underwriting_year, broker, policy_status

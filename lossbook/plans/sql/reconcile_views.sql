WITH marked AS (
    SELECT incurred_loss, policies.policy_id IS NULL AS orphan FROM losses LEFT JOIN policies USING (policy_id)
),
sides (measure, base, in_portfolio, orphans, of_claims) AS (
    SELECT 'policy_count', (SELECT count(*) FROM policies), count(*), 0, false FROM portfolio
    UNION ALL
    SELECT 'written_premium', (SELECT sum(written_premium) FROM policies), sum(written_premium), 0, false FROM portfolio
    UNION ALL
    SELECT 'earned_premium', (SELECT sum(earned) FROM valued_policies), sum(earned), 0, false FROM portfolio
    UNION ALL
    SELECT 'claim_count', count(*), (SELECT sum(claim_count)::BIGINT FROM portfolio), count(*) FILTER (orphan), true
    FROM marked
    UNION ALL
    SELECT 'incurred_loss', sum(incurred_loss), (SELECT sum(incurred) FROM portfolio),
        sum(incurred_loss) FILTER (orphan), true
    FROM marked
)
SELECT measure, coalesce(base, 0)::DOUBLE AS base_total, coalesce(in_portfolio, 0)::DOUBLE AS portfolio_total,
    CASE WHEN of_claims THEN base_total END AS claims_total, coalesce(orphans, 0)::DOUBLE AS orphan_total,
    coalesce(base, 0) = coalesce(in_portfolio, 0) + coalesce(orphans, 0) AS reconciled
FROM sides

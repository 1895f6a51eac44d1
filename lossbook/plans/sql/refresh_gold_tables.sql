WITH winners AS (
    SELECT policy_id, line_of_business, t.inception_date, t.written_premium,
        change_kind IS NOT DISTINCT FROM 'void' AS voided
    FROM messages JOIN typed_messages t USING (feed_seq)
    WHERE policy_id IS NOT NULL AND (voided OR (t.inception_date IS NOT NULL AND t.written_premium IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, feed_seq DESC) = 1
),
merged AS (
    SELECT policy_id, line_of_business, inception_date, written_premium FROM policies ANTI JOIN winners USING (policy_id)
    UNION ALL
    SELECT policy_id, line_of_business, inception_date, written_premium FROM winners WHERE NOT voided
),
later AS (
    SELECT claim_id, sum(change) AS change,
        last(policy_id ORDER BY booked_at, movement_id) FILTER (policy_id IS NOT NULL) AS policy
    FROM bookings WHERE booked_at >= TIMESTAMP '2026-02-01' GROUP BY claim_id
),
rolled AS (
    SELECT if(claims.claim_id IS NULL, policy, claims.policy_id) AS policy_id,
        sum(coalesce(incurred_loss, 0) + coalesce(change, 0)) AS incurred
    FROM claims FULL JOIN later ON claims.claim_id = later.claim_id
    WHERE claims.claim_id IS NULL OR loss_date <= DATE '2026-04-30'
    GROUP BY 1
),
sides AS (
    SELECT true AS opens, line_of_business, underwriting_year, earned, incurred FROM portfolio
    UNION ALL
    SELECT false, line_of_business, year(inception_date)::INT,
        sign(cents) * ((2 * abs(cents) * days + 365) // 730)::DECIMAL(30) * 0.01, incurred
    FROM (
        SELECT *, (written_premium::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
            CASE WHEN inception_date IS NOT NULL THEN least(greatest(DATE '2026-04-30' - inception_date, 0), 365) END AS days
        FROM merged LEFT JOIN rolled USING (policy_id)
    )
)
SELECT line_of_business, underwriting_year,
    count(*) FILTER (opens) AS opening_policies, count(*) FILTER (NOT opens) AS closing_policies,
    coalesce(sum(earned) FILTER (opens), 0)::DOUBLE AS opening_earned,
    coalesce(sum(earned) FILTER (NOT opens), 0)::DOUBLE AS closing_earned,
    coalesce(sum(incurred) FILTER (opens), 0)::DOUBLE AS opening_incurred,
    coalesce(sum(incurred) FILTER (NOT opens), 0)::DOUBLE AS closing_incurred,
    opening_incurred / nullif(opening_earned, 0) AS opening_ratio,
    closing_incurred / nullif(closing_earned, 0) AS closing_ratio
FROM sides
GROUP BY line_of_business, underwriting_year

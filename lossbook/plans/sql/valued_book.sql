-- The book at 2025-12-31. Money is rounded in integer cents, halves away from zero.
WITH targets (line_of_business, target) AS (
    VALUES ('Property', 0.61), ('Motor', 0.72), ('Liability', 0.69), ('Marine', 0.58)
),
valued_policies AS (
    SELECT *,
        year(inception_date)::INT AS underwriting_year,
        CASE WHEN inception_date IS NOT NULL THEN least(greatest(DATE '2025-12-31' - inception_date, 0), 365) END AS days,
        (written_premium::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
        sign(cents) * ((2 * abs(cents) * days + 365) // 730)::DECIMAL(30) * 0.01 AS earned,
        sign(cents) * ((2 * abs(cents) + 12) // 24)::DECIMAL(30) * 0.01 AS twelfth,
        CASE WHEN cancelled THEN 'Cancelled' WHEN inception_date + 365 < DATE '2025-12-31' THEN 'Expired'
            ELSE 'Active' END AS policy_status
    FROM policies
),
losses AS (
    SELECT *, year(loss_date)::INT AS loss_year FROM claims WHERE loss_date <= DATE '2025-12-31'
),
customer_regions AS (
    SELECT customer_id, country, region FROM insureds LEFT JOIN country_regions USING (country)
),
regional_losses AS (
    SELECT losses.*, customer_id, country, region
    FROM losses LEFT JOIN policies USING (policy_id) LEFT JOIN customer_regions USING (customer_id)
),
portfolio AS (
    SELECT valued_policies.*, coalesce(n, 0) AS claim_count, coalesce(i, 0) AS incurred, coalesce(p, 0) AS paid,
        coalesce(c, 0) AS reserved, coalesce(r, 0) AS recovered
    FROM valued_policies LEFT JOIN (
        SELECT policy_id, count(*) AS n, sum(incurred_loss) AS i, sum(paid_loss) AS p, sum(case_reserve) AS c,
            sum(recovery_amount) AS r
        FROM losses GROUP BY policy_id
    ) USING (policy_id)
),
regional_portfolio AS (
    SELECT * FROM portfolio LEFT JOIN customer_regions USING (customer_id)
),
schedule AS (
    SELECT *, (date_trunc('month', inception_date) + to_months(month_no::INT))::DATE AS earned_month
    FROM (SELECT *, unnest(range(12)) AS month_no FROM valued_policies)
    WHERE earned_month <= DATE '2025-12-31'
),
-- A claim's calibration factor is wanted / actual, with actual positive.
scalable_losses AS (
    SELECT losses.*, coalesce(w * sign(a), 1) AS wanted, coalesce(abs(a), 1) AS actual
    FROM losses LEFT JOIN (
        SELECT line_of_business, (target * e * 10000)::HUGEINT AS w, (i * 10000)::HUGEINT AS a
        FROM targets
        JOIN (SELECT line_of_business, sum(earned) AS e FROM valued_policies GROUP BY ALL) USING (line_of_business)
        JOIN (SELECT line_of_business, sum(incurred_loss) AS i FROM losses GROUP BY ALL) USING (line_of_business)
        WHERE e IS NOT NULL AND i <> 0
    ) USING (line_of_business)
),
calibrated_losses AS (
    SELECT claim_id, policy_id, line_of_business, scaled[1] AS paid_loss, scaled[2] AS case_reserve,
        scaled[3] AS incurred_loss, scaled[4] AS recovery_amount
    FROM (
        SELECT *,
            [(amount::DECIMAL(30, 2) * 100)::HUGEINT * wanted
                FOR amount IN [paid_loss, case_reserve, incurred_loss, recovery_amount]] AS products,
            [sign(x) * ((2 * abs(x) + actual) // (2 * actual))::DECIMAL(30) * 0.01 FOR x IN products] AS scaled
        FROM scalable_losses
    )
),
bookings AS (
    SELECT DISTINCT * REPLACE (
            make_timestamp(epoch_us(booked_at)) AS booked_at, make_timestamp(epoch_us(received_at)) AS received_at
        ),
        coalesce(paid_change, 0)::DECIMAL(30, 2) + coalesce(reserve_change, 0) AS change
    FROM claim_movements
),
messages AS (
    SELECT DISTINCT feed_seq, make_timestamp(epoch_us(changed_at)) AS changed_at,
        nullif(trim(COLUMNS(* EXCLUDE (feed_seq, changed_at)), ' '), '')
    FROM policy_feed
),
typed_messages AS (
    SELECT feed_seq,
        CASE WHEN regexp_full_match(inception_date, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(inception_date AS DATE) END AS inception_date,
        CASE WHEN regexp_full_match(COLUMNS('premium|insured|deductible|amount'), '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN try_cast(COLUMNS('premium|insured|deductible|amount') AS DECIMAL(18, 2)) END,
        CASE lower(cancelled) WHEN 'true' THEN true WHEN 'false' THEN false END AS cancelled
    FROM messages
),
last_changes AS (
    SELECT policy_id, customer_id, line_of_business, product, t.inception_date, t.written_premium, t.sum_insured,
        t.deductible, t.commission_amount, t.other_expense_amount, broker, t.cancelled,
        change_kind IS NOT DISTINCT FROM 'void' AS voided
    FROM messages JOIN typed_messages t USING (feed_seq)
    WHERE policy_id IS NOT NULL AND (voided OR (t.inception_date IS NOT NULL AND t.written_premium IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, feed_seq DESC) = 1
),
merged_policies AS (
    SELECT * FROM policies ANTI JOIN last_changes USING (policy_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (voided) FROM last_changes WHERE NOT voided
),
rolled_claims AS (
    SELECT claim_id, if(claims.claim_id IS NULL, policy, policy_id) AS policy_id,
        coalesce(status, claim_status) AS claim_status,
        coalesce(coalesce(paid_loss, 0) + paid, paid_loss) AS paid_loss,
        coalesce(coalesce(case_reserve, 0) + reserved, case_reserve) AS case_reserve,
        coalesce(coalesce(incurred_loss, 0) + paid + reserved, incurred_loss) AS incurred_loss,
        coalesce(coalesce(recovery_amount, 0) + recovered, recovery_amount) AS recovery_amount,
        loss_date, claims.claim_id IS NULL AS inserted
    FROM claims FULL JOIN (
        SELECT claim_id, coalesce(sum(paid_change), 0) AS paid, coalesce(sum(reserve_change), 0) AS reserved,
            coalesce(sum(recovery_change), 0) AS recovered,
            last(claim_status ORDER BY booked_at, movement_id) FILTER (claim_status IS NOT NULL) AS status,
            last(policy_id ORDER BY booked_at, movement_id) FILTER (policy_id IS NOT NULL) AS policy
        FROM bookings WHERE booked_at >= TIMESTAMP '2026-02-01' GROUP BY claim_id
    ) USING (claim_id)
),
forms AS (
    SELECT *,
        nullif(lower(trim(measure_phrase, ' ')), '') AS measure_words,
        nullif(lower(trim(dimension_phrase, ' ')), '') AS dimension_words,
        nullif(lower(trim(filter_phrase, ' ')), '') AS filter_words
    FROM questions
)

WITH typed AS (
    SELECT policy_id, customer_id, t.written_premium,
        policy_id IS NOT NULL AND t.inception_date IS NOT NULL AND t.written_premium IS NOT NULL
        AND (t.sum_insured IS NULL) = (m.sum_insured IS NULL) AND (t.deductible IS NULL) = (m.deductible IS NULL)
        AND (t.commission_amount IS NULL) = (m.commission_amount IS NULL)
        AND (t.other_expense_amount IS NULL) = (m.other_expense_amount IS NULL)
        AND (t.cancelled IS NULL) = (m.cancelled IS NULL) AS good
    FROM messages m JOIN typed_messages t USING (feed_seq)
),
offered AS (
    SELECT 1 AS delivery, customer_id AS id, NULL AS parent, NULL::DECIMAL(18, 2) AS premium FROM insureds
    UNION ALL SELECT unnest([2, 3, 4, 6]), policy_id, customer_id, written_premium FROM policies
    UNION ALL SELECT unnest(if(good, [3, 4, 6], [3, 6])), policy_id, customer_id, written_premium FROM typed
    UNION ALL SELECT 5, policy_id, customer_id, written_premium FROM merged_policies
),
figures AS (
    SELECT delivery, count(offered.delivery) AS row_count, row_count - count(id) AS null_keys,
        sum(premium)::DOUBLE AS total,
        (SELECT count(*) FROM (
            SELECT id FROM offered o WHERE o.delivery = d.delivery GROUP BY id HAVING count(id) > 1
        )) AS repeated,
        count(parent) FILTER (parent NOT IN (SELECT customer_id FROM insureds)) AS orphans
    FROM range(1, 7) d (delivery) LEFT JOIN offered USING (delivery)
    GROUP BY d.delivery
)
SELECT f.delivery::INT AS delivery, if(f.delivery = 1, 'customers', 'policies') AS table_name,
    f.row_count AS offered_rows, f.null_keys, if(f.null_keys > 0, 'rejected', 'stored') AS outcome,
    s.row_count AS stored_rows, s.total AS stored_premium, s.repeated AS repeated_keys, s.orphans AS orphan_rows,
    s.repeated + s.orphans = 0 AS certified
FROM figures f ASOF JOIN (SELECT * FROM figures WHERE null_keys = 0) s ON f.delivery >= s.delivery

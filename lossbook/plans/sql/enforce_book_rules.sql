WITH judged AS (
    SELECT *, (abs(incurred_loss::DECIMAL(30, 2) - paid_loss - case_reserve) > 0.01) IS TRUE AS unbalanced,
        (claim_status = 'Closed' AND case_reserve <> 0) IS TRUE AS still_reserved
    FROM losses
),
sizes (table_name, stored_rows, quarantined_rows) AS (
    SELECT 'customers', count(*), 0 FROM insureds
    UNION ALL SELECT 'policies', count(*), 0 FROM policies
    UNION ALL SELECT 'claims', count(*) FILTER (NOT (unbalanced OR still_reserved)),
        count(*) FILTER (unbalanced OR still_reserved) FROM judged
),
counts (table_name, check_name, action, breaches) AS (
    SELECT 'customers', 'region_is_known', 'warn', count(*) FILTER (region IS NULL) FROM customer_regions
    UNION ALL SELECT 'policies', 'premium_is_positive', 'warn', count(*) FILTER (written_premium <= 0) FROM policies
    UNION ALL SELECT 'policies', 'earned_within_written', 'warn', count(*) FILTER (earned > written_premium)
        FROM valued_policies
    UNION ALL SELECT 'claims', 'claim_has_id', 'fail', count(*) FILTER (claim_id IS NULL) FROM judged
    UNION ALL SELECT 'claims', 'incurred_is_paid_plus_reserve', 'quarantine', count(*) FILTER (unbalanced) FROM judged
    UNION ALL SELECT 'claims', 'closed_has_no_reserve', 'quarantine', count(*) FILTER (still_reserved) FROM judged
    UNION ALL SELECT 'claims', 'report_not_before_loss', 'warn', count(*) FILTER (report_date < loss_date) FROM judged
)
SELECT * FROM counts JOIN sizes USING (table_name)

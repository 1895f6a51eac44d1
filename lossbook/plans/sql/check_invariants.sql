WITH verdicts (rule_name, breach) AS (
    SELECT 'incurred_is_paid_plus_reserve', abs(incurred_loss::DECIMAL(30, 2) - paid_loss - case_reserve) > 0.01
    FROM claims
    UNION ALL
    SELECT 'closed_has_no_reserve', (claim_status = 'Closed')::INT * (case_reserve <> 0)::INT = 1 FROM claims
    UNION ALL
    SELECT 'report_not_before_loss', report_date < loss_date FROM claims
    UNION ALL
    SELECT 'earned_within_written', earned > written_premium FROM valued_policies
),
rules (rule_name) AS (
    VALUES ('incurred_is_paid_plus_reserve'), ('closed_has_no_reserve'), ('report_not_before_loss'),
        ('earned_within_written')
)
SELECT rule_name, count(breach) AS checked, count(verdicts.rule_name) - count(breach) AS unchecked,
    count(*) FILTER (breach) AS breaches, breaches = 0 AS passed
FROM rules LEFT JOIN verdicts USING (rule_name)
GROUP BY rule_name

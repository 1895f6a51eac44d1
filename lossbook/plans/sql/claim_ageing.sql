SELECT claim_id, claim_status, (DATE '2025-12-31' - report_date)::INT AS age_days,
    CASE WHEN age_days IS NOT NULL
        THEN least(greatest(0.35 + age_days / 730 - if(line_of_business = 'Liability', 0.25, 0), 0.1), 0.95)
    END AS closure_score
FROM losses

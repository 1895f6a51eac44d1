WITH amounts AS (
    SELECT DISTINCT notice_id, closed, incurred_loss::DECIMAL(28, 2) AS incurred,
        if(closed, incurred, round(incurred * coalesce(paid_share, 0), 2)) AS paid,
        cause_of_loss IN (
            'Theft', 'Cargo Theft', 'Third-Party PD', 'Third-Party BI', 'Property Damage', 'Vessel Collision'
        ) AS recoverable,
        round(incurred * if(recoverable, coalesce(recovery_rate, 0), 0), 2) AS recovered
    FROM claim_notices
)
SELECT notice_id, if(closed, 'Closed', 'Open') AS claim_status, paid::DOUBLE AS paid_loss,
    (incurred - paid)::DOUBLE AS case_reserve, recovered::DOUBLE AS recovery_amount,
    (incurred - recovered)::DOUBLE AS net_incurred_loss, incurred >= 250000 AS large_loss_flag
FROM amounts

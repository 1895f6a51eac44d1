WITH dated AS (
    SELECT DISTINCT n.*, line_of_business, inception_date + loss_offset_days AS loss_date
    FROM claim_notices n JOIN policies USING (policy_id)
)
SELECT notice_id, 'CLM-' || (2999999 + row_number() OVER (ORDER BY policy_id, notice_id)) AS claim_id, policy_id,
    line_of_business, loss_date, loss_date + if(report_lag_days < 0, 0, floor(report_lag_days))::INT AS report_date,
    CASE WHEN handler_no >= 0 THEN printf('Handler-%02d', handler_no::BIGINT + 1) END AS claim_handler
FROM dated
WHERE loss_date <= DATE '2025-12-31'

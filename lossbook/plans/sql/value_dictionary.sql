WITH cells (field_name, stored_value) AS (
    SELECT 'insureds.' || unnest(['country', 'segment', 'industry']), unnest([country, segment, industry]) FROM insureds
    UNION ALL
    SELECT 'policies.' || unnest(['line_of_business', 'product', 'broker']), unnest([line_of_business, product, broker])
    FROM policies
    UNION ALL
    SELECT 'claims.' || unnest(['cause_of_loss', 'claim_status']), unnest([cause_of_loss, claim_status]) FROM claims
)
SELECT field_name, stored_value, count(*) AS row_count,
    first_value(stored_value) OVER (
        PARTITION BY field_name, lower(trim(stored_value, ' ')) ORDER BY count(*) DESC, stored_value
    ) AS usual_spelling
FROM cells
WHERE stored_value IS NOT NULL
GROUP BY field_name, stored_value

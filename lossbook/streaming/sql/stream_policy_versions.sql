SELECT policy_id, feed_seq, changed_at, customer_id, line_of_business, broker, written_premium,
    change_kind IS NOT DISTINCT FROM 'void' AS voided, count(*) OVER (PARTITION BY policy_id) AS version_count
FROM messages
WHERE policy_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, feed_seq DESC) = 1

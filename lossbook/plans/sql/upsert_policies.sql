WITH winners AS (
    SELECT feed_seq, policy_id, customer_id, line_of_business, t.inception_date, t.written_premium, broker,
        change_kind IS NOT DISTINCT FROM 'void' AS voided
    FROM messages JOIN typed_messages t USING (feed_seq)
    WHERE policy_id IS NOT NULL AND (voided OR (t.inception_date IS NOT NULL AND t.written_premium IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY changed_at DESC, feed_seq DESC) = 1
)
SELECT policy_id, customer_id, line_of_business, inception_date, written_premium::DOUBLE AS written_premium, broker,
    'kept' AS outcome, NULL::BIGINT AS feed_seq
FROM policies ANTI JOIN winners USING (policy_id)
UNION ALL
SELECT policy_id, customer_id, line_of_business, inception_date, written_premium, broker,
    if(policy_id IN (SELECT policy_id FROM policies), 'updated', 'inserted'), feed_seq
FROM winners WHERE NOT voided

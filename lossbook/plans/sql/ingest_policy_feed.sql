SELECT feed_seq, policy_id, customer_id, line_of_business, product, t.inception_date,
    t.written_premium::DOUBLE AS written_premium, t.sum_insured::DOUBLE AS sum_insured,
    t.deductible::DOUBLE AS deductible, t.commission_amount::DOUBLE AS commission_amount,
    t.other_expense_amount::DOUBLE AS other_expense_amount, broker, t.cancelled,
    CASE
        WHEN policy_id IS NULL THEN 'policy_id'
        WHEN t.inception_date IS NULL THEN 'inception_date'
        WHEN t.written_premium IS NULL THEN 'written_premium'
        WHEN t.sum_insured IS NULL AND m.sum_insured IS NOT NULL THEN 'sum_insured'
        WHEN t.deductible IS NULL AND m.deductible IS NOT NULL THEN 'deductible'
        WHEN t.commission_amount IS NULL AND m.commission_amount IS NOT NULL THEN 'commission_amount'
        WHEN t.other_expense_amount IS NULL AND m.other_expense_amount IS NOT NULL THEN 'other_expense_amount'
        WHEN t.cancelled IS NULL AND m.cancelled IS NOT NULL THEN 'cancelled'
    END AS problem
FROM messages m JOIN typed_messages t USING (feed_seq)

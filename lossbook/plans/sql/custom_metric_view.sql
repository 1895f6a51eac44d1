SELECT product, date_trunc('quarter', inception_date)::DATE AS inception_quarter, count(*) AS policy_count,
    count(DISTINCT customer_id) AS customer_count, sum(sum_insured)::DOUBLE AS sum_insured,
    sum(written_premium) / sum(sum_insured) AS premium_rate, count(*) FILTER (cancelled) / count(*) AS cancellation_rate
FROM policies
WHERE sum_insured >= 1000000
GROUP BY ALL

SELECT line_of_business, date_trunc('month', inception_date)::DATE AS inception_month, count(*) AS policy_count,
    count(*) FILTER (earned <> coalesce(scheduled, 0)) AS differing_policies, sum(earned)::DOUBLE AS daily_earned,
    coalesce(sum(scheduled), 0)::DOUBLE AS scheduled_earned, sum(coalesce(scheduled, 0) - earned)::DOUBLE AS gap
FROM valued_policies LEFT JOIN (SELECT policy_id, sum(twelfth) AS scheduled FROM schedule GROUP BY ALL) USING (policy_id)
WHERE earned IS NOT NULL
GROUP BY ALL

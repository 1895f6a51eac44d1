WITH accounts AS (
    SELECT customer_id, sum(days) / 365 AS w, sum(claim_count)::BIGINT AS n,
        sum(w) OVER () AS t, sum(n) OVER () / t AS m, count(*) OVER () AS i
    FROM portfolio WHERE days > 0 AND customer_id IS NOT NULL GROUP BY customer_id
),
spread AS (
    SELECT *, (sum(w * (n / w - m) ^ 2) OVER () - (i - 1) * m) / nullif(t - sum(w * w) OVER () / t, 0) AS a FROM accounts
)
SELECT customer_id, w AS exposure, n AS claim_count, if(i > 1 AND a > 0, w / (w + m / a), 0) AS credibility,
    credibility * n / w + (1 - credibility) * m AS blended_frequency
FROM spread

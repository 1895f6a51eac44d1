WITH banded AS (
    SELECT *, DATE '2025-12-31' - report_date AS age,
        CASE WHEN age >= 730 THEN 'older' WHEN age >= 365 THEN 'second_year' WHEN age >= 0 THEN 'first_year'
            WHEN age < 0 THEN 'not_yet_reported' ELSE 'unknown' END AS age_band,
        coalesce(case_reserve, 0) AS reserved
    FROM losses WHERE claim_status = 'Open'
)
SELECT claim_handler, age_band, count(*) AS claim_count, coalesce(sum(paid_loss), 0)::DOUBLE AS paid_loss,
    sum(reserved)::DOUBLE AS case_reserve,
    sum(reserved) / nullif(sum(sum(reserved)) OVER (PARTITION BY claim_handler), 0) AS reserve_share
FROM banded
GROUP BY claim_handler, age_band

SELECT date_trunc('month', make_timestamp(epoch_us(asked_at)))::DATE AS asked_month, field_name AS measure,
    count(*) AS question_count, count(DISTINCT asker) AS asker_count, count(helpful) AS vote_count,
    count(*) FILTER (NOT helpful) AS unhelpful_count, unhelpful_count / nullif(vote_count, 0) AS unhelpful_share
FROM forms LEFT JOIN vocabulary ON phrase = measure_words AND field_value IS NULL
GROUP BY asked_month, measure

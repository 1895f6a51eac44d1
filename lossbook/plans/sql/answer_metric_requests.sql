WITH requests AS (
    SELECT question_id, m.field_name AS measure, d.field_name AS dimension, f.field_name AS field, f.field_value
    FROM forms
    JOIN vocabulary m ON m.phrase = measure_words
    LEFT JOIN vocabulary d ON d.phrase = dimension_words
    LEFT JOIN vocabulary f ON f.phrase = filter_words
    WHERE m.field_name IN ('loss_ratio', 'incurred_loss', 'earned_premium')
        AND (dimension_words IS NULL OR d.field_name IN ('region', 'line_of_business'))
        AND (filter_words IS NULL OR f.field_name IN ('region', 'line_of_business'))
),
cells AS (
    SELECT region, line_of_business, sum(incurred) AS incurred, sum(earned) AS earned
    FROM regional_portfolio GROUP BY ALL
)
SELECT question_id,
    CASE dimension WHEN 'region' THEN region WHEN 'line_of_business' THEN line_of_business END AS item,
    measure,
    CASE measure WHEN 'loss_ratio' THEN sum(incurred) / nullif(sum(earned), 0)
        WHEN 'incurred_loss' THEN sum(incurred)::DOUBLE ELSE sum(earned)::DOUBLE END AS answer
FROM requests
JOIN cells ON field IS NULL OR field_value = CASE field WHEN 'region' THEN region ELSE line_of_business END
GROUP BY question_id, item, measure

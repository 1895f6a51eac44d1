SELECT question_id, m.field_name AS measure_field, d.field_name AS dimension_field,
    (measure_words IS NOT NULL AND m.field_name IS NULL)::INT
        + (dimension_words IS NOT NULL AND d.field_name IS NULL)::INT AS unresolved
FROM forms
LEFT JOIN vocabulary m ON m.phrase = measure_words AND m.field_value IS NULL
LEFT JOIN vocabulary d ON d.phrase = dimension_words AND d.field_value IS NULL

SELECT question_id, filter_words AS phrase, field_name, coalesce(field_value, filter_phrase) AS canonical_value,
    field_name IS NOT NULL AS resolved
FROM forms
LEFT JOIN vocabulary ON vocabulary.phrase = filter_words AND field_name IS NOT NULL AND field_value IS NOT NULL
WHERE filter_words IS NOT NULL

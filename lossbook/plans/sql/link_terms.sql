WITH terms AS (
    SELECT term, definition, lower(trim(term, ' ')) AS own_name,
        [trim(piece, ' ') FOR piece IN string_split(linked_asset, ' / ') IF contains(piece, '.')] AS links,
        lower(trim(unnest(list_append(string_split(coalesce(synonyms, ''), ','), term)), ' ')) AS name
    FROM glossary
)
SELECT DISTINCT question_id, term, if(name = own_name, 'term', 'synonym') AS matched_by, definition,
    CASE WHEN len(links) > 0 THEN array_to_string([substr(link, strpos(link, '.') + 1) FOR link IN links], '|') END AS assets
FROM forms JOIN terms ON name = measure_words

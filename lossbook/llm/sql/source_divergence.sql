WITH docs AS (
    SELECT row_number() OVER () AS doc, ifnull(lang, '') AS lang, ifnull(source, '') AS source,
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), counts AS (
    SELECT lang, source, term, lang_count, ifnull(used, 0) AS own_count
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM uses GROUP BY ALL) USING (lang, source, term)
), rates AS (
    SELECT lang, source, term, own_count,
        1 + 1000000000 * (own_count + 1) // sum(own_count + 1) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (lang_count + 1) // sum(lang_count + 1) OVER (PARTITION BY lang, source) AS q
    FROM counts
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS value
    FROM rates a JOIN rates b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    UNION ALL
    SELECT a.lang, a.source, b.source, 0
    FROM (SELECT DISTINCT lang, source FROM docs) a
    JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
), parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(value)::BIGINT AS value FROM pairs GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM rates WHERE own_count > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200

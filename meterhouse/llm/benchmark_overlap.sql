-- Every window of every item against every window of that length in every document.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE item_id IS NOT NULL AND size > 0),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts JOIN sizes ON item_id IS NULL OR size = least(len(words), 10)
),
hits AS (
    SELECT found.doc_id, wanted.item_id, unnest(range(found.start, found.start + found.size)) AS word
    FROM windows AS found JOIN windows AS wanted USING (phrase)
    WHERE found.doc_id IS NOT NULL AND wanted.item_id IS NOT NULL
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS texts (is_item, id, text)
), shingles AS (
    SELECT DISTINCT is_item, id, shingle
    FROM (SELECT is_item, id, unnest(list_zip(words, words[2:], words[3:], words[4:], words[5:], true)) AS shingle
        FROM worded)
), item_shingles AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), contained AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN item_shingles USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(item_id) > 0 AS contaminated, coalesce(max(containment), 0) AS containment,
    coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id

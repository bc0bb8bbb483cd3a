-- Every usable entry of every statistics page.
WITH objects AS (
    SELECT page_id, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.statistics') AS entries
    FROM (SELECT DISTINCT * FROM statistics_pages)
), members AS (
    SELECT unnest(json_keys(entries)) AS manga_id, page_id, fetched_at AS pulled_at,
        unnest(json_extract(entries, '$.*')) AS payload
    FROM objects
    WHERE json_type(entries) = 'OBJECT'
)
SELECT * REPLACE (payload::VARCHAR AS payload) FROM members WHERE json_type(payload) = 'OBJECT'

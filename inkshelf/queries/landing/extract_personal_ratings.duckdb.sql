WITH objects AS (
    SELECT sync_id, page_id,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.ratings') AS entries
    FROM follow_pages
    WHERE endpoint = 'ratings'
), members AS (
    SELECT sync_id, unnest(json_keys(entries)) AS manga_id, page_id,
        unnest(json_extract(entries, '$.*')) AS entry
    FROM objects
    WHERE json_type(entries) = 'OBJECT'
)
SELECT sync_id, manga_id, page_id,
    TRY_CAST(regexp_extract(entry ->> '$.rating', {{whole_number}}) AS INTEGER) AS rating,
    TRY_CAST(regexp_extract(entry ->> '$.createdAt', {{iso_time}}) AS TIMESTAMPTZ) AS rated_at,
    rating IS NOT NULL AND (rated_at IS NOT NULL OR coalesce(entry ->> '$.createdAt', '') = '')
        AS is_readable
FROM members
QUALIFY row_number() OVER (PARTITION BY sync_id, manga_id ORDER BY page_id DESC) = 1

WITH objects AS (
    SELECT table_name, pulled_at,
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.attributes') AS attributes
    FROM (
        SELECT 'manga_responses' AS table_name, pulled_at, payload FROM manga_responses
        UNION ALL SELECT 'chapter_responses', pulled_at, payload FROM chapter_responses
    )
), members AS (
    SELECT table_name, pulled_at, unnest(json_keys(attributes)) AS attribute_key,
        unnest(json_type(attributes, '$.*')) AS kind
    FROM objects
    WHERE json_type(attributes) = 'OBJECT'
)
SELECT table_name, attribute_key,
    CASE
        WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
        WHEN kind = 'VARCHAR' THEN 'string'
        ELSE 'number'
    END AS json_type,
    count(*) AS documents, min(pulled_at) AS first_pulled_at, max(pulled_at) AS last_pulled_at
FROM members
GROUP BY ALL

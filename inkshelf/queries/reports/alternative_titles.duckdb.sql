WITH elements AS (
    SELECT manga_id, unnest(json_extract(alt_titles, '$[*]')) AS element FROM {{stage_manga}}
), members AS (
    SELECT manga_id, unnest(json_keys(element)) AS language,
        unnest(json_extract_string(element, '$.*')) AS title
    FROM elements
    WHERE json_type(element) = 'OBJECT'
)
SELECT DISTINCT * FROM members WHERE title != ''

SELECT table_name, row_key, reason, if(reason = 'bad_value', bad_fields, []) AS bad_fields
FROM (
    SELECT 'manga_responses' AS table_name, manga_id AS row_key, reason, bad_fields
    FROM {{assessed_manga}}
    UNION ALL
    SELECT 'chapter_responses', chapter_id, reason, bad_fields FROM {{assessed_chapters}}
    UNION ALL
    SELECT 'manga_statistics', manga_id, reason, bad_fields FROM {{assessed_statistics}}
)
WHERE reason IS NOT NULL

WITH pages AS (
    SELECT 'manga' AS resource, * FROM manga_pages UNION SELECT 'chapter', * FROM chapter_pages
), classified AS (
    SELECT resource, page_id, -1 AS record_pos, NULL AS record_id,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'bad_json'
            WHEN json_type(body) != 'OBJECT' THEN 'bad_json'
            WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
        END AS reason
    FROM pages
    UNION ALL
    SELECT resource, page_id, record_pos, record_id,
        CASE
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN record_id IS NULL THEN 'no_id'
            WHEN resource = 'chapter' AND parent_id IS NULL THEN 'no_parent'
        END
    FROM {{page_records}}
)
SELECT * FROM classified WHERE reason IS NOT NULL

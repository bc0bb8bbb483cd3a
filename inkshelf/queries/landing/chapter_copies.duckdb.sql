-- Every usable copy of every chapter.
WITH pages AS (FROM chapter_pages)
SELECT record_id AS chapter_id, parent_id AS manga_id, page_id, record_pos,
    fetched_at AS pulled_at, created_at, record::VARCHAR AS payload
FROM {{page_records}}
WHERE record_id IS NOT NULL AND parent_id IS NOT NULL

-- Every usable copy of every manga.
WITH pages AS (FROM manga_pages)
SELECT record_id AS manga_id, page_id, record_pos, count(*) OVER (PARTITION BY record_id) AS copies,
    fetched_at AS pulled_at, created_at, record::VARCHAR AS payload
FROM {{page_records}}
WHERE record_id IS NOT NULL

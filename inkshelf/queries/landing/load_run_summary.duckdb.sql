WITH fetched AS (
    SELECT 'manga' AS resource, fetched_at, page_id FROM manga_pages
    UNION SELECT 'chapter', fetched_at, page_id FROM chapter_pages
    UNION SELECT 'statistics', fetched_at, page_id FROM statistics_pages
), exported AS (
    SELECT 'manga' AS resource, page_id, manga_id AS id FROM {{manga_copies}}
    UNION ALL SELECT 'chapter', page_id, chapter_id FROM {{chapter_copies}}
    UNION ALL SELECT 'statistics', page_id, manga_id FROM {{statistics_copies}}
)
SELECT resource, fetched_at AS pulled_at, count(DISTINCT page_id) AS pages,
    count(id) AS total_exported, count(DISTINCT id) AS distinct_ids
FROM fetched LEFT JOIN exported USING (resource, page_id)
GROUP BY ALL

SELECT *,
    row_number() OVER (PARTITION BY manga_id ORDER BY published_at NULLS LAST, chapter_id) AS list_pos,
    (list_pos - 1) // 100 * 100 AS page_offset,
    count(*) OVER (PARTITION BY manga_id) AS total
FROM {{listed_chapters}}
WHERE manga_id IS NOT NULL

SELECT list_pos, total, 20 AS page_limit, page_offset, * EXCLUDE (list_pos, total, page_offset)
FROM {{manga_chapter_pages}}
WHERE list_pos <= 20
    AND manga_id = (SELECT manga_id FROM {{manga_demand}} ORDER BY requests DESC, manga_id LIMIT 1)

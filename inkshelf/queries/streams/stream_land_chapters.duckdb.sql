WITH landed AS {{land_chapter_pages}}
SELECT chapter_id, manga_id, pulled_at, page_id, payload FROM landed
UNION ALL
SELECT chapter_id, manga_id, pulled_at, NULL, payload
FROM chapter_responses ANTI JOIN landed USING (chapter_id)

WITH landed AS {{land_chapter_pages}}
SELECT chapter_id, manga_id, pulled_at, payload,
    if(chapter_id IN (SELECT chapter_id FROM chapter_responses), 'updated', 'inserted') AS action
FROM landed
UNION ALL
SELECT chapter_id, manga_id, pulled_at, payload, 'kept'
FROM chapter_responses ANTI JOIN landed USING (chapter_id)

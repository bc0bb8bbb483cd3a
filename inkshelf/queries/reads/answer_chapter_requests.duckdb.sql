WITH chapters AS {{stage_chapters}}, lists AS (
    SELECT '/manga/' || manga_id || '/chapters' AS path,
        list(chapter_id ORDER BY published_at NULLS LAST, chapter_id) AS ids
    FROM chapters
    GROUP BY manga_id
    UNION ALL
    SELECT '/chapters/recent', list(chapter_id ORDER BY published_at DESC NULLS FIRST, chapter_id)
    FROM chapters
    WHERE NOT is_unavailable
)
SELECT path, query_string, is_valid, if(is_valid, coalesce(len(ids), 0), NULL) AS total,
    if(is_valid, coalesce(ids[skipped + 1:skipped + size], []), NULL) AS chapter_ids
FROM {{page_requests}} LEFT JOIN lists USING (path)
WHERE regexp_full_match(path, '/chapters/recent|/manga/[^/]+/chapters')

WITH grouped AS (
    SELECT manga_id, count(*) AS chapter_count,
        if(count(*) = 1, 'New chapter: ', 'New chapters: ') || manga_title AS message_title,
        'https://catalog.example/'
            || if(count(*) = 1, 'chapter/' || min(chapter_id), 'title/' || manga_id) AS url,
        string_agg(
            '[Ch. ' || coalesce(chapter_number, '?') || coalesce(' — ' || title, '')
                || '](https://catalog.example/chapter/' || chapter_id || ')',
            chr(10) ORDER BY published_at NULLS LAST, chapter_id
        ) AS description
    FROM {{followed_chapters}}
    WHERE pulled_at > {{chapter_feed_checkpoint}}
    GROUP BY manga_id, manga_title
)
SELECT g.*, m.cover_url AS thumbnail_url FROM grouped g LEFT JOIN {{stage_manga}} m USING (manga_id)

SELECT chapter_id, manga_id,
    row_number() OVER (PARTITION BY manga_id ORDER BY published_at NULLS LAST, chapter_id)
        AS line_number,
    manga_title, chapter_number, c.title AS chapter_title, published_at, cover_url,
    c.pulled_at <= {{chapter_feed_checkpoint}} AS is_repeat
FROM {{followed_chapters}} c LEFT JOIN {{stage_manga}} m USING (manga_id)
WHERE c.pulled_at > {{chapter_feed_checkpoint}} - INTERVAL 2 HOURS

WITH released AS (
    SELECT manga_id, chapter_id, chapter_number, published_at, count(*) OVER manga AS chapters,
        count(*) FILTER (published_at > followed_at) OVER manga AS since_follow
    FROM {{stage_chapters}} JOIN user_follows USING (manga_id)
    WHERE is_unavailable IS NOT TRUE AND published_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
    WINDOW manga AS (PARTITION BY manga_id)
    QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY published_at DESC, chapter_id DESC) = 1
)
SELECT manga_id, f.title, m.status, f.rating AS user_rating,
    (f.rating - s.rating_average)::DECIMAL(13, 2) AS rating_gap,
    coalesce(r.chapters, 0) AS chapters, coalesce(r.since_follow, 0) AS chapters_since_follow,
    r.chapter_id AS latest_chapter_id, r.chapter_number AS latest_chapter_number,
    r.published_at AS latest_published_at
FROM user_follows f
LEFT JOIN {{stage_manga}} m USING (manga_id)
LEFT JOIN {{stage_statistics}} s USING (manga_id)
LEFT JOIN released r USING (manga_id)

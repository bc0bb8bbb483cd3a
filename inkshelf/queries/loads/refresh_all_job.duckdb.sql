WITH stored_manga AS (
    SELECT manga_id FROM manga_responses UNION SELECT manga_id FROM {{due_manga}}
), figures AS (
    WITH manga_responses AS (FROM stored_manga) SELECT * FROM {{load_statistics_job}}
), chapters AS (
    SELECT manga_id, count(*) AS chapter_count FROM {{load_chapters_job}} GROUP BY manga_id
)
SELECT m.manga_id, m.title, m.status, m.tags, m.ingested_at, s.rating_bayesian, s.follows,
    s.pulled_at AS statistics_pulled_at, f.rating AS user_rating, f.followed_at AS user_followed_at,
    f.manga_id IS NOT NULL AS is_followed, coalesce(c.chapter_count, 0) AS chapter_count
FROM {{load_manga_job}} m
LEFT JOIN figures s ON s.manga_id = m.manga_id
LEFT JOIN {{sync_follows_job}} f ON f.manga_id = m.manga_id
LEFT JOIN chapters c ON c.manga_id = m.manga_id

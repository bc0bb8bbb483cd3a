WITH candidates AS (
    SELECT *, row_number() OVER (ORDER BY created_at NULLS FIRST, chapter_id) AS place
    FROM {{due_chapters}}
)
SELECT chapter_id, manga_id, created_at, window_start,
    coalesce(
        (SELECT window_start FROM candidates WHERE place = 251), TIMESTAMPTZ '2025-07-01 00:00:00+00'
    ) AS checkpoint_at
FROM candidates
WHERE place <= 250

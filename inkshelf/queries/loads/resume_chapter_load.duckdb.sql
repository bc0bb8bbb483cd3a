WITH windows AS (
    SELECT count(*) AS total FROM {{load_windows}} WHERE job_name = 'load_chapters'
), written AS (
    SELECT chapter_id, manga_id,
        if((SELECT total FROM windows) >= 3 AND (number >= 3 OR created_at IS NULL), 2, 1)
            AS last_attempt
    FROM {{due_chapters}}
)
SELECT *,
    (SELECT greatest(range_start, range_end) FROM {{load_ranges}} WHERE job_name = 'load_chapters')
        AS checkpoint_at
FROM (
    FROM written
    UNION ALL
    SELECT chapter_id, manga_id, 0 FROM chapter_responses ANTI JOIN written USING (chapter_id)
)

WITH waiting AS (
    SELECT job_name, number, chapter_id IN (SELECT chapter_id FROM chapter_responses) AS known
    FROM {{due_chapters}}
    UNION ALL
    SELECT job_name, number, manga_id IN (SELECT manga_id FROM manga_responses) FROM {{due_manga}}
)
SELECT job_name, window_start, window_end,
    count(*) FILTER (NOT known) AS new_records, count(*) FILTER (known) AS stored_records
FROM {{load_windows}} LEFT JOIN waiting USING (job_name, number)
GROUP BY ALL

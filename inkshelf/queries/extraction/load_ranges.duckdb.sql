-- The range that each load has yet to cover, and the width of its windows.
SELECT job_name,
    coalesce(last_pulled_at, TIMESTAMPTZ '2018-01-01 00:00:00+00') AS range_start,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS range_end,
    to_hours(24 * days) AS width
FROM (VALUES ('load_chapters', 7), ('load_manga', 60)) AS jobs(job_name, days)
LEFT JOIN job_checkpoints USING (job_name)

WITH days AS (
    SELECT DISTINCT manga_id, (published_at AT TIME ZONE 'UTC')::DATE AS released_on
    FROM {{stage_chapters}}
    WHERE manga_id IS NOT NULL AND published_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
), gaps AS (
    SELECT *, released_on - lag(released_on) OVER (PARTITION BY manga_id ORDER BY released_on) AS gap
    FROM days
)
SELECT manga_id, count(*) AS release_days, max(released_on) AS last_release,
    (DATE '2025-07-01' - max(released_on))::INTEGER AS days_silent,
    median(gap)::DOUBLE AS median_gap_days, max(gap)::INTEGER AS longest_gap_days
FROM gaps
GROUP BY manga_id

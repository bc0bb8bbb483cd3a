WITH timed AS (
    SELECT logged_at, app, TRY_CAST(
        regexp_extract(message, '^duration: (\d{1,12}\.\d{3}) ms(?:$|  statement: )', 1)
        AS DECIMAL(18, 3)
    ) AS ms
    FROM {{read_lines}}
    WHERE logged_at IS NOT NULL AND level = 'LOG'
)
SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS hour_start, app, count(*) AS durations,
    count(*) FILTER (ms >= 1000) AS slow_durations, sum(ms)::DECIMAL(28, 3) AS total_ms,
    max(ms) AS max_ms
FROM timed
WHERE ms IS NOT NULL
GROUP BY ALL

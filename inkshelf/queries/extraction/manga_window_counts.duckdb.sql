WITH windows AS (
    SELECT (row_number() OVER (ORDER BY window_start))::INTEGER AS window_number, window_start,
        least(window_start + to_hours(24 * 60), TIMESTAMPTZ '2025-07-01 00:00:00+00') AS window_end
    FROM range(
        TIMESTAMPTZ '2018-01-01 00:00:00+00', TIMESTAMPTZ '2025-07-01 00:00:00+00', to_hours(24 * 60)
    ) AS starts(window_start)
), dated AS (
    SELECT manga_id, {{payload_created_at}} AS created_at FROM manga_responses
)
SELECT window_number, window_start, window_end,
    count(manga_id) AS records, count(manga_id) - count(created_at) AS undated
FROM windows LEFT JOIN dated
    ON if(created_at IS NULL, window_number = 1, created_at >= window_start AND created_at < window_end)
GROUP BY ALL

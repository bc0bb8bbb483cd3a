WITH dated AS (
    SELECT chapter_id, {{payload_created_at}} AS created_at,
        coalesce(created_at, TIMESTAMPTZ '2018-01-01 00:00:00+00') AS counted_at
    FROM chapter_responses
)
SELECT chapter_id, created_at, window_start, window_end,
    row_number() OVER (PARTITION BY window_start ORDER BY created_at NULLS FIRST, chapter_id) - 1
        AS record_offset,
    record_offset // 100 AS page_number
FROM dated JOIN {{adaptive_window_plan}}
    ON cap = 10000 AND counted_at >= window_start AND counted_at < window_end

WITH pages AS (
    SELECT window_start, page_number * 100 AS page_offset, count(*) AS records
    FROM {{assign_window_pages}}
    GROUP BY ALL
), requests AS (
    SELECT window_start, window_end, unnest(generate_series(0, records, 100)) AS page_offset
    FROM {{adaptive_window_plan}}
    WHERE cap = 10000
)
SELECT window_start, window_end, date_trunc('second', window_start) AS created_since, page_offset,
    coalesce(records, 0) AS records, page_offset < 10000 AS is_reachable
FROM requests LEFT JOIN pages USING (window_start, page_offset)

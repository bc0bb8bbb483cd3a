SELECT path, round(ms[1], 1) AS p50_ms, round(ms[2], 1) AS p95_ms, round(ms[3], 1) AS p99_ms, calls
FROM (
    SELECT path, count(*) AS calls,
        quantile_cont(duration_ms, [0.5, 0.95, 0.99]) FILTER (isfinite(duration_ms)) AS ms
    FROM api_requests
    GROUP BY path
)

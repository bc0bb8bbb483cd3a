SELECT (ts AT TIME ZONE 'UTC')::DATE AS request_date,
    CASE
        WHEN path IN ('/manga', '/chapters/recent', '/health') THEN path
        WHEN regexp_full_match(path, '/manga/[^/]+') THEN '/manga/{id}'
        WHEN regexp_full_match(path, '/manga/[^/]+/chapters') THEN '/manga/{id}/chapters'
        ELSE 'other'
    END AS route,
    count(*) AS requests, count(*) FILTER (status_code >= 400) AS errors,
    avg(duration_ms) FILTER (isfinite(duration_ms)) AS mean_ms,
    quantile_cont(duration_ms, 0.95) FILTER (isfinite(duration_ms)) AS p95_ms
FROM api_requests
GROUP BY ALL

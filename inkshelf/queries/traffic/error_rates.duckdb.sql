SELECT *, (((2000 * errors + total) // (2 * total)) * 0.1)::DECIMAL(4, 1) AS error_pct
FROM (
    SELECT path, count(*) FILTER (status_code >= 400) AS errors, count(*) AS total
    FROM api_requests
    GROUP BY ALL
)

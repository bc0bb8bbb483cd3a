SELECT fingerprint, count(*) AS calls, count(duration_ms) AS timed_calls,
    sum(duration_ms)::DECIMAL(28, 3) AS total_ms, avg(duration_ms) AS mean_ms,
    max(duration_ms) AS max_ms
FROM {{shaped_statements}}
GROUP BY fingerprint

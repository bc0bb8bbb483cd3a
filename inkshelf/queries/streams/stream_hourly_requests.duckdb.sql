SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, path, count(*) AS requests,
    count(*) FILTER (status_code >= 400) AS errors
FROM api_requests
GROUP BY ALL

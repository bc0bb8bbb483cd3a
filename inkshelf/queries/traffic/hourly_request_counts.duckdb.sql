SELECT hour_start, count(id) AS requests, count(*) FILTER (status_code >= 400) AS errors,
    count(DISTINCT client_ip) AS callers
FROM range(
    TIMESTAMPTZ '2025-06-17 00:00:00+00', TIMESTAMPTZ '2025-07-02 00:00:00+00', INTERVAL 1 HOUR
) AS hours(hour_start)
LEFT JOIN api_requests ON ts >= hour_start AND ts < hour_start + INTERVAL 1 HOUR
GROUP BY hour_start

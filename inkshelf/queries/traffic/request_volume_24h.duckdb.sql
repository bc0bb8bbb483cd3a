SELECT path, count(*) AS requests
FROM api_requests
WHERE ts > TIMESTAMPTZ '2025-06-30 00:00:00+00'
GROUP BY ALL

SELECT split_part(path, '/', 3) AS manga_id, count(*) AS requests, count(DISTINCT client_ip) AS callers
FROM api_requests
WHERE method = 'GET' AND regexp_full_match(path, '/manga/[^/]+(/chapters)?')
GROUP BY ALL

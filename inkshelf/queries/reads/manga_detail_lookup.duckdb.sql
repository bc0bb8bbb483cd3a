WITH asked AS (
    SELECT DISTINCT split_part(path, '/', 3) AS manga_id
    FROM api_requests
    WHERE method = 'GET' AND regexp_full_match(path, '/manga/[^/]+')
)
SELECT a.manga_id, m.manga_id IS NOT NULL AS found, m.* EXCLUDE (manga_id, pulled_at)
FROM asked a LEFT JOIN {{stage_manga}} m ON m.manga_id = a.manga_id

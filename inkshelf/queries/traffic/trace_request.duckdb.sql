SELECT * FROM api_requests
WHERE request_id = (
    SELECT request_id FROM api_requests WHERE isfinite(duration_ms) ORDER BY duration_ms DESC, id LIMIT 1
)

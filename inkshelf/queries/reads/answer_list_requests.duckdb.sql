WITH matched AS (
    SELECT query_string, is_valid, size, skipped,
        coalesce(list(manga_id ORDER BY title NULLS LAST, manga_id) FILTER (manga_id IS NOT NULL), [])
            AS ids
    FROM (FROM {{page_requests}} WHERE path = '/manga') r LEFT JOIN {{stage_manga}} m
        ON (r.status IS NULL OR r.status = m.status)
        AND (r.content_rating IS NULL OR r.content_rating = m.content_rating)
        AND (r.tag IS NULL OR list_contains(m.tags, r.tag))
    GROUP BY ALL
)
SELECT query_string, is_valid, if(is_valid, len(ids), NULL) AS total,
    if(is_valid, ids[skipped + 1:skipped + size], NULL) AS manga_ids
FROM matched

WITH copies AS (
    -- Staging copies pulled_at untouched, so the page can ride along in it.
    WITH manga_responses AS (
        SELECT manga_id, payload, struct_pack(page_id, record_pos, fetched_at := pulled_at) AS pulled_at
        FROM {{manga_copies}}
    )
    SELECT * EXCLUDE (pulled_at), pulled_at AS arrival FROM {{stage_manga}}
)
SELECT * EXCLUDE (arrival), arrival.fetched_at AS pulled_at, arrival.page_id
FROM copies
QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY arrival DESC) = 1
UNION ALL
SELECT *, NULL FROM {{stage_manga}} ANTI JOIN copies USING (manga_id)

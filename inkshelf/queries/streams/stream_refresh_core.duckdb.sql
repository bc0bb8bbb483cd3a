WITH entries AS (
    -- Staging copies pulled_at untouched, so the page can ride along in it.
    WITH manga_statistics AS (
        SELECT manga_id, payload, struct_pack(page_id, fetched_at := pulled_at) AS pulled_at
        FROM {{statistics_copies}}
    )
    SELECT * EXCLUDE (pulled_at), pulled_at AS arrival FROM {{stage_statistics}}
), winners AS (
    FROM (
        SELECT *, arrival.fetched_at AS pulled_at, arrival.page_id FROM entries
        UNION ALL BY NAME
        FROM {{stage_statistics}}
    )
    QUALIFY row_number() OVER (
        PARTITION BY manga_id ORDER BY pulled_at DESC, page_id DESC NULLS LAST
    ) = 1
)
SELECT manga_id, c.title, w.rating_average, w.rating_bayesian, w.follows, w.comments_count,
    w.pulled_at AS statistics_pulled_at, c.is_followed
FROM {{compile_core_job}} c LEFT JOIN winners w USING (manga_id)

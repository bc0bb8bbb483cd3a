WITH reloaded AS (
    SELECT manga_id, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS pulled_at, payload
    FROM {{land_manga_pages}}
    WHERE created_at IS NULL OR (
        created_at >= TIMESTAMPTZ '2021-04-01 00:00:00+00'
        AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    )
)
FROM reloaded
UNION ALL
SELECT manga_id, pulled_at, payload FROM manga_responses WHERE NOT EXISTS (FROM reloaded)

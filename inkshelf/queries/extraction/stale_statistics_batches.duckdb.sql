WITH stale AS (
    FROM manga_responses ANTI JOIN (
        FROM {{stage_statistics}} WHERE pulled_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
    ) USING (manga_id)
)
FROM (WITH manga_responses AS (FROM stale) FROM {{statistics_request_batches}})

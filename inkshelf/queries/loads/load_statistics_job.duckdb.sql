WITH staged AS {{stage_statistics}}, fetched AS (
    SELECT * REPLACE (TIMESTAMPTZ '2025-07-01 00:00:00+00' AS pulled_at)
    FROM {{captured_statistics}} SEMI JOIN manga_responses USING (manga_id)
), loaded AS (
    FROM fetched WHERE pulled_at > ALL (SELECT pulled_at FROM staged)
)
FROM loaded UNION ALL FROM staged ANTI JOIN loaded USING (manga_id)

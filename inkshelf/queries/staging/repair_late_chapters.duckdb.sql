WITH late AS (
    SELECT * FROM {{captured_chapters}} WHERE pulled_at <= TIMESTAMPTZ '2025-06-01 00:00:00+00'
), unreflected AS (
    SELECT * EXCLUDE (pulled_at) FROM late
    EXCEPT
    SELECT * EXCLUDE (pulled_at) FROM {{stage_chapters}}
)
SELECT * FROM late SEMI JOIN unreflected USING (chapter_id)

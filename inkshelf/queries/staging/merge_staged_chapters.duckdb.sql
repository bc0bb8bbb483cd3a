WITH staged AS (
    SELECT * REPLACE (TIMESTAMPTZ '2025-06-01 00:00:00+00' AS ingested_at) FROM {{stage_chapters}}
), due AS (
    SELECT * FROM {{upsert_raw_chapters}}
    WHERE pulled_at > (SELECT max(ingested_at) FROM staged) OR NOT EXISTS (FROM staged)
), merged AS (
    WITH chapter_responses AS (FROM due) SELECT * FROM {{stage_chapters}}
)
SELECT *, if(chapter_id IN (SELECT chapter_id FROM staged), 'updated', 'inserted') AS action
FROM merged
UNION ALL
SELECT *, 'kept' FROM staged ANTI JOIN merged USING (chapter_id)

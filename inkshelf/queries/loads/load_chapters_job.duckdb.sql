WITH staged AS (
    SELECT * REPLACE (pulled_at AS ingested_at) FROM {{stage_chapters}}
), loaded AS (
    SELECT * REPLACE (ingested_at AS pulled_at)
    FROM {{captured_chapters}} SEMI JOIN {{due_chapters}} USING (chapter_id)
)
SELECT *,
    coalesce(
        ingested_at > {{chapter_feed_checkpoint}}
        AND is_unavailable IS NOT TRUE
        AND manga_id IN (SELECT manga_id FROM user_follows),
        false
    ) AS announced
FROM (FROM loaded UNION ALL FROM staged ANTI JOIN loaded USING (chapter_id))

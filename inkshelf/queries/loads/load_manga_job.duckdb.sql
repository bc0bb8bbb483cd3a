WITH staged AS (
    SELECT * REPLACE (pulled_at AS ingested_at) FROM {{stage_manga}}
), loaded AS (
    SELECT * REPLACE (ingested_at AS pulled_at)
    FROM {{captured_manga}} SEMI JOIN {{due_manga}} USING (manga_id)
)
SELECT *,
    coalesce(ingested_at > {{manga_feed_checkpoint}} AND list_has_any(tags, {{watched_tags}}), false)
        AS announced
FROM (FROM loaded UNION ALL FROM staged ANTI JOIN loaded USING (manga_id))

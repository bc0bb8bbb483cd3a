WITH counted AS (
    SELECT manga_id, count(*) AS chapters FROM {{stage_chapters}} GROUP BY manga_id
), figures AS {{stage_statistics}}, missing AS (
    SELECT manga_id FROM counted
    UNION SELECT manga_id FROM figures
    UNION SELECT manga_id FROM user_follows
    EXCEPT SELECT manga_id FROM {{stage_manga}}
)
SELECT manga_id, coalesce(chapters, 0) AS chapters,
    manga_id IN (SELECT manga_id FROM figures) AS has_statistics,
    manga_id IN (SELECT manga_id FROM user_follows) AS is_followed,
    if(manga_id IN (SELECT manga_id FROM manga_responses), 'rejected', 'not_loaded') AS reason
FROM missing LEFT JOIN counted USING (manga_id)
WHERE manga_id IS NOT NULL

-- Every row of every checked table, as a JSON object.
SELECT 'manga_responses' AS subject, manga_id AS row_key, to_json(t) AS cells FROM manga_responses t
UNION ALL SELECT 'chapter_responses', chapter_id, to_json(t) FROM chapter_responses t
UNION ALL SELECT 'manga_statistics', manga_id, to_json(t) FROM manga_statistics t
UNION ALL SELECT 'user_follows', manga_id, to_json(t) FROM user_follows t
UNION ALL SELECT 'stage_manga', manga_id, to_json(t) FROM {{stage_manga}} t
UNION ALL SELECT 'stage_chapters', chapter_id, to_json(t) FROM {{stage_chapters}} t
UNION ALL SELECT 'stage_statistics', manga_id, to_json(t) FROM {{stage_statistics}} t
UNION ALL SELECT 'core_manga', manga_id, to_json(t) FROM {{compile_core_job}} t

WITH landed_manga AS {{land_manga_pages}}, landed_figures AS {{land_statistics_pages}}, raw_manga AS (
    SELECT manga_id, pulled_at, payload FROM landed_manga
    UNION ALL
    SELECT manga_id, pulled_at, payload FROM manga_responses ANTI JOIN landed_manga USING (manga_id)
), built_manga AS {{stage_manga}}, merged_manga AS (
    WITH manga_responses AS (
        FROM raw_manga WHERE pulled_at > TIMESTAMPTZ '2025-06-01 00:00:00+00' OR NOT EXISTS (FROM built_manga)
    )
    SELECT * FROM {{stage_manga}}
), raw_keys(table_name, id, pulled_at) AS (
    SELECT 'manga_responses', manga_id, pulled_at FROM raw_manga
    UNION ALL SELECT 'chapter_responses', chapter_id, pulled_at FROM {{upsert_raw_chapters}}
    UNION ALL SELECT 'manga_statistics', manga_id, pulled_at FROM landed_figures
    UNION ALL SELECT 'manga_statistics', manga_id, pulled_at
        FROM manga_statistics ANTI JOIN landed_figures USING (manga_id)
), staged_keys(table_name, id, pulled_at) AS (
    SELECT 'manga_responses', manga_id, pulled_at FROM merged_manga
    UNION ALL SELECT 'manga_responses', manga_id, pulled_at FROM built_manga ANTI JOIN merged_manga USING (manga_id)
    UNION ALL SELECT 'chapter_responses', chapter_id, pulled_at FROM {{merge_staged_chapters}}
    UNION ALL SELECT 'manga_statistics', manga_id, pulled_at FROM {{merge_staged_statistics}}
)
SELECT table_name,
    CASE
        WHEN s.id IS NULL THEN 'unstaged'
        WHEN r.id IS NULL THEN 'staged_only'
        WHEN s.pulled_at IS NOT DISTINCT FROM r.pulled_at THEN 'current'
        WHEN s.pulled_at IS NULL OR s.pulled_at < r.pulled_at THEN 'behind'
        ELSE 'ahead'
    END AS state,
    count(*) AS keys
FROM raw_keys r FULL JOIN staged_keys s USING (table_name, id)
GROUP BY ALL

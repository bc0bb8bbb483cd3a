WITH covered AS (
    SELECT DISTINCT manga_id, TRY_CAST(split_part(chapter_number, '.', 1) AS INTEGER) AS number
    FROM {{stage_chapters}}
    WHERE manga_id IS NOT NULL AND is_unavailable IS NOT TRUE
        AND regexp_full_match(chapter_number, '[0-9]{1,9}(\.[0-9]+)?')
)
SELECT manga_id, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY manga_id ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing_count
FROM covered
QUALIFY missing_count > 0

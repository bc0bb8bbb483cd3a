WITH numbered AS (
    SELECT row_number() OVER (ORDER BY title NULLS LAST, manga_id) - 1 AS place,
        count(*) OVER () AS total,
        struct_pack(
            manga_id, source, title, status, year, content_rating, original_language, tags, authors,
            cover_url
        ) AS summary
    FROM {{stage_manga}}
)
SELECT place // 100 * 100 AS page_offset, 100 AS page_limit, total,
    list(summary ORDER BY place) AS data
FROM numbered
GROUP BY page_offset, total
UNION ALL
SELECT 0, 100, 0, [] WHERE NOT EXISTS (FROM numbered)

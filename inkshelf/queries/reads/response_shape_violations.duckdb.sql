SELECT manga_id, (list_pos - 1) // 20 * 20 AS page_offset,
    list(chapter_id ORDER BY list_pos) AS chapter_ids,
    if(bool_or(is_unavailable IS NULL), ['is_unavailable'], [])
        || if(bool_or(language IS NULL), ['language'], []) AS missing_fields
FROM {{manga_chapter_pages}}
WHERE language IS NULL OR is_unavailable IS NULL
GROUP BY 1, 2

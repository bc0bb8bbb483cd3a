SELECT chapter_id, manga_id, pulled_at,
    if(chapter_id IN (SELECT chapter_id FROM {{stage_chapters}}), 'stale', 'missing') AS problem
FROM {{repair_late_chapters}}

SELECT row_number() OVER (ORDER BY published_at DESC NULLS FIRST, chapter_id) AS list_pos,
    count(*) OVER () AS total, *
FROM {{listed_chapters}}
WHERE NOT is_unavailable
QUALIFY list_pos <= 100

SELECT row_number() OVER (ORDER BY title NULLS LAST, manga_id) AS list_pos, count(*) OVER () AS total,
    20 AS page_limit, 0::BIGINT AS page_offset,
    manga_id, source, title, status, year, content_rating, original_language, tags, authors, cover_url
FROM {{stage_manga}}
WHERE status = 'ongoing' AND list_contains(tags, 'Action')
QUALIFY list_pos <= 20

SELECT
    o.manga_id,
    [name FOR name IN [
        if(o.artists IS DISTINCT FROM n.artists, 'artists', NULL),
        if(o.authors IS DISTINCT FROM n.authors, 'authors', NULL),
        if(o.content_rating IS DISTINCT FROM n.content_rating, 'content_rating', NULL),
        if(o.cover_url IS DISTINCT FROM n.cover_url, 'cover_url', NULL),
        if(o.description IS DISTINCT FROM n.description, 'description', NULL),
        if(o.original_language IS DISTINCT FROM n.original_language, 'original_language', NULL),
        if(o.status IS DISTINCT FROM n.status, 'status', NULL),
        if(o.tags IS DISTINCT FROM n.tags, 'tags', NULL),
        if(o.title IS DISTINCT FROM n.title, 'title', NULL),
        if(o.title_japanese IS DISTINCT FROM n.title_japanese, 'title_japanese', NULL),
        if(o.year IS DISTINCT FROM n.year, 'year', NULL)
    ] IF name IS NOT NULL] AS changed_columns,
    o.status AS old_status,
    n.status AS new_status,
    o.updated_at_source AS old_updated_at,
    n.updated_at_source AS new_updated_at
FROM {{stage_manga}} o
JOIN {{captured_manga}} n ON n.manga_id = o.manga_id
WHERE len(changed_columns) > 0

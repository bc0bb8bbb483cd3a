SELECT manga_id, sync_id, title, rating, rated_at,
    CASE
        WHEN title IS NULL THEN 'null_title'
        WHEN NOT is_readable THEN 'unreadable_rating'
        WHEN rating NOT BETWEEN 1 AND 10 THEN 'rating_range'
    END AS problem
FROM {{follow_records}}
QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY page_id DESC, record_pos DESC) = 1

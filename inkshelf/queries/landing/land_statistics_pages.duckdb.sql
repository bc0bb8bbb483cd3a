SELECT * FROM {{statistics_copies}}
QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY page_id DESC) = 1

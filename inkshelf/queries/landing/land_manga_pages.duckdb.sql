SELECT * FROM {{manga_copies}}
QUALIFY row_number() OVER (PARTITION BY manga_id ORDER BY page_id DESC, record_pos DESC) = 1

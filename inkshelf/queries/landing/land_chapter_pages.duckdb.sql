SELECT * FROM {{chapter_copies}}
QUALIFY row_number() OVER (PARTITION BY chapter_id ORDER BY page_id DESC, record_pos DESC) = 1

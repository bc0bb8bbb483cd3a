-- The staged form of the landed manga.
WITH manga_responses AS {{land_manga_pages}} SELECT * FROM {{stage_manga}}

-- The staged form of the landed chapters.
WITH chapter_responses AS {{land_chapter_pages}} SELECT * FROM {{stage_chapters}}

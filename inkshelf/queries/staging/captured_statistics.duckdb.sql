-- The staged form of the landed statistics.
WITH manga_statistics AS {{land_statistics_pages}} SELECT * FROM {{stage_statistics}}

-- Chapters with the fields of a response.
SELECT * EXCLUDE (created_at_source, updated_at_source, ingested_at, pulled_at)
FROM {{stage_chapters}}

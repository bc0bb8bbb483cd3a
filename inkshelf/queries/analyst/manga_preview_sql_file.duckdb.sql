SELECT * EXCLUDE (artists, cover_url, ingested_at, pulled_at) FROM {{stage_manga}}

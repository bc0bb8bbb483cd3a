WITH keys(subject, column_name) AS (VALUES
    ('manga_responses', 'manga_id'), ('chapter_responses', 'chapter_id'),
    ('manga_statistics', 'manga_id'), ('user_follows', 'manga_id'), ('stage_manga', 'manga_id'),
    ('stage_chapters', 'chapter_id'), ('stage_statistics', 'manga_id'), ('core_manga', 'manga_id')
), filled(subject, severity, column_names) AS (VALUES
    ('manga_responses', 'error', ['payload', 'pulled_at']),
    ('chapter_responses', 'error', ['payload', 'pulled_at']),
    ('chapter_responses', 'warn', ['manga_id']),
    ('manga_statistics', 'error', ['payload', 'pulled_at']),
    ('stage_manga', 'error', ['source']),
    ('stage_manga', 'warn', ['title', 'original_language', 'cover_url']),
    ('stage_chapters', 'error', ['language', 'is_unavailable', 'ingested_at']),
    ('stage_chapters', 'warn', ['manga_id', 'published_at']),
    ('stage_statistics', 'error', ['pulled_at']),
    ('core_manga', 'error', ['is_followed']),
    ('core_manga', 'warn', ['title'])
)
SELECT subject, column_name, unnest(['not_null', 'unique']) AS check_name, 'error' AS severity,
    NULL AS accepted
FROM keys
UNION ALL
SELECT subject, unnest(column_names), 'not_null', severity, NULL FROM filled
UNION ALL
VALUES
    ('stage_manga', 'source', 'accepted_values', 'error', ['catalog']),
    ('stage_manga', 'status', 'accepted_values', 'warn',
        ['ongoing', 'completed', 'hiatus', 'cancelled']),
    ('stage_manga', 'content_rating', 'accepted_values', 'warn',
        ['safe', 'suggestive', 'erotica', 'pornographic'])

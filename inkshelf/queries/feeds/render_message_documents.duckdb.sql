WITH messages AS (
    SELECT 'chapters' AS feed, * FROM {{notify_new_chapters}}
    UNION ALL BY NAME
    SELECT 'manga' AS feed, * FROM {{notify_new_manga}}
)
SELECT feed, manga_id, '**' || message_title || '**' || chr(10) || description AS content,
    thumbnail_url IS NOT NULL AS has_thumbnail,
    json_object('content', content)::VARCHAR AS plain_json,
    json_object('embeds', [json_merge_patch(
        json_object('title', message_title, 'url', url, 'description', description, 'color', 16738112),
        json_object('thumbnail', if(has_thumbnail, json_object('url', thumbnail_url), NULL))
    )])::VARCHAR AS embed_json
FROM messages

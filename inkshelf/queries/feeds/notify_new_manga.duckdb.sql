SELECT manga_id, pulled_at, 'New manga: ' || coalesce(title, '?') AS message_title,
    'https://catalog.example/title/' || manga_id AS url,
    concat_ws(
        ' | ',
        array_to_string([tag FOR tag IN tags IF list_contains({{watched_tags}}, tag)], ' · '),
        nullif(status, ''),
        year
    ) AS description,
    cover_url AS thumbnail_url
FROM {{stage_manga}}
WHERE pulled_at > {{manga_feed_checkpoint}} AND list_has_any(tags, {{watched_tags}})

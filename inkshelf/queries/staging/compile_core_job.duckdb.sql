SELECT
    m.* EXCLUDE (alt_titles, pulled_at),
    s.* EXCLUDE (manga_id, pulled_at),
    s.pulled_at AS statistics_pulled_at,
    f.rating AS user_rating,
    f.rated_at AS user_rated_at,
    f.followed_at AS user_followed_at,
    f.manga_id IS NOT NULL AS is_followed
FROM {{stage_manga}} m
LEFT JOIN {{stage_statistics}} s ON s.manga_id = m.manga_id
LEFT JOIN user_follows f ON f.manga_id = m.manga_id

WITH accepted AS (FROM {{incoming_follows}} WHERE problem IS NULL)
SELECT a.manga_id, a.title,
    coalesce(f.followed_at, TIMESTAMPTZ '2025-07-01 00:00:00+00') AS followed_at,
    a.rating, a.rated_at, if(f.manga_id IS NULL, 'inserted', 'updated') AS action
FROM accepted a LEFT JOIN user_follows f ON f.manga_id = a.manga_id
UNION ALL
SELECT manga_id, title, followed_at, rating, rated_at, 'kept'
FROM user_follows ANTI JOIN accepted USING (manga_id)

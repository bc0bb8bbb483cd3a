SELECT creator, count(*) AS works,
    count(*) FILTER (list_contains(authors, creator)) AS authored,
    count(*) FILTER (list_contains(artists, creator)) AS drawn,
    coalesce(sum(c.chapters), 0)::BIGINT AS chapters, coalesce(sum(follows), 0)::BIGINT AS total_follows,
    min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, unnest(list_distinct(authors || artists)) AS creator FROM {{stage_manga}})
LEFT JOIN (SELECT manga_id, count(*) AS chapters FROM {{stage_chapters}} GROUP BY ALL) c USING (manga_id)
LEFT JOIN {{stage_statistics}} USING (manga_id)
GROUP BY creator

SELECT scanlation_group, date_trunc('month', published_at AT TIME ZONE 'UTC')::DATE AS month_start,
    count(*) AS chapters, count(DISTINCT manga_id) AS manga_count,
    count(*) FILTER (is_unavailable) AS unavailable, coalesce(sum(pages), 0)::BIGINT AS total_pages
FROM {{stage_chapters}}
WHERE published_at IS NOT NULL
GROUP BY ALL

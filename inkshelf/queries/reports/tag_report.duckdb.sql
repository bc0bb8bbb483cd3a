SELECT tag, status, count(*) AS manga_count, count(*) FILTER (is_followed) AS followed_count,
    coalesce(sum(follows), 0)::BIGINT AS total_follows, avg(rating_bayesian) AS mean_bayesian,
    avg(user_rating) AS mean_user_rating
FROM (SELECT *, unnest(tags) AS tag FROM {{compile_core_job}})
WHERE tag IS NOT NULL
GROUP BY ALL

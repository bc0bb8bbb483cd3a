SELECT tag,
    (row_number() OVER (
        PARTITION BY tag ORDER BY rating_bayesian DESC, follows DESC NULLS LAST, manga_id
    ))::INTEGER AS list_pos,
    manga_id, title, rating_bayesian, follows, is_followed
FROM (SELECT *, unnest(tags) AS tag FROM {{compile_core_job}})
WHERE tag IS NOT NULL AND rating_bayesian IS NOT NULL
QUALIFY list_pos <= 10

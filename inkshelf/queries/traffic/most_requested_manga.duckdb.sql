SELECT (row_number() OVER (ORDER BY requests DESC, manga_id))::INTEGER AS list_pos,
    manga_id, title, requests, callers, follows, is_followed
FROM {{manga_demand}} JOIN {{compile_core_job}} USING (manga_id)
QUALIFY list_pos <= 100

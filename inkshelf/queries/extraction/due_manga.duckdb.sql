-- The landed manga that the next load takes, each with its window.
SELECT *
FROM {{land_manga_pages}} JOIN {{load_windows}}
    ON job_name = 'load_manga'
    AND if(created_at IS NULL, number = 1, created_at >= window_start AND created_at < window_end)

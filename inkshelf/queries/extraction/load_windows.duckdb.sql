SELECT job_name, row_number() OVER (PARTITION BY job_name ORDER BY window_start) AS number,
    window_start, least(window_start + width, range_end) AS window_end
FROM (SELECT *, unnest(range(range_start, range_end, width)) AS window_start FROM {{load_ranges}})

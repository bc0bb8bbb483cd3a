SELECT date_trunc('month', created_at_source AT TIME ZONE 'UTC')::DATE AS month_start,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.95) AS p95_hours,
    max(hours) AS max_hours, count(*) AS chapters
FROM (
    SELECT *, (epoch_us(pulled_at) - epoch_us(created_at_source)) / 3600e6 AS hours
    FROM {{stage_chapters}}
)
WHERE created_at_source IS NOT NULL
GROUP BY ALL

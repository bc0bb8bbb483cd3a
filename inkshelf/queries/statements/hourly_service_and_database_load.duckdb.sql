WITH service AS (
    SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS requests,
        count(*) FILTER (status_code >= 500) AS server_errors
    FROM api_requests
    GROUP BY ALL
), executed AS (
    SELECT time_bucket(INTERVAL 1 HOUR, logged_at) AS hour_start, count(*) AS statements,
        count(*) FILTER (duration_ms >= 1000) AS slow_statements, sum(duration_ms) AS database_ms,
        sum(duration_ms) FILTER (app = 'dashboards') AS dashboard_ms
    FROM {{statement_executions}}
    GROUP BY ALL
)
SELECT hour_start, coalesce(requests, 0) AS requests, coalesce(server_errors, 0) AS server_errors,
    coalesce(statements, 0) AS statements, coalesce(slow_statements, 0) AS slow_statements,
    coalesce(database_ms, 0)::DECIMAL(28, 3) AS database_ms,
    coalesce(dashboard_ms, 0)::DECIMAL(28, 3) AS dashboard_ms
FROM service FULL JOIN executed USING (hour_start)

WITH entries AS (
    SELECT *, lead(level) OVER process AS next_level, lead(message) OVER process AS next_message,
        regexp_extract(
            message, '(?s)^(?:duration: (\d{1,12}\.\d{3}) ms  )?(statement): (.*)$',
            ['ms', 'keyword', 'sql']
        ) AS part
    FROM {{parse_statement_log}}
    WINDOW process AS (PARTITION BY log_file, pid ORDER BY line_id)
)
SELECT line_id, log_file, logged_at, pid, user_name, db_name, app, client, part.sql AS statement,
    TRY_CAST(CASE
        WHEN part.ms != '' THEN part.ms
        WHEN next_level = 'LOG' THEN regexp_extract(next_message, '^duration: (\d{1,12}\.\d{3}) ms$', 1)
    END AS DECIMAL(18, 3)) AS duration_ms,
    if(next_level = 'ERROR', next_message, NULL) AS error_message
FROM entries
WHERE level = 'LOG' AND part.keyword = 'statement'

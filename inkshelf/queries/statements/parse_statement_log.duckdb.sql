WITH lines AS (
    SELECT *, max(if(starts_with(line, chr(9)), NULL, line_id))
        OVER (PARTITION BY log_file ORDER BY line_id) AS owner_id
    FROM {{read_lines}}
), tails AS (
    SELECT owner_id AS line_id, string_agg(chr(10) || line[2:], '' ORDER BY lines.line_id) AS tail
    FROM lines
    WHERE starts_with(line, chr(9))
    GROUP BY owner_id
)
SELECT line_id, log_file, logged_at, pid, user_name, db_name, app, client, level,
    message || coalesce(tail, '') AS message
FROM lines LEFT JOIN tails USING (line_id)
WHERE logged_at IS NOT NULL

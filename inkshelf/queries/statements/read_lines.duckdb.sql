-- Each distinct log line with the fields of its prefix; logged_at is null unless it starts an entry.
SELECT line_id, log_file,
    TRY_CAST(part.time || '+00' AS TIMESTAMPTZ) AS logged_at, TRY_CAST(part.pid AS BIGINT) AS pid,
    part.user_name, part.db_name, part.app, part.client, part.level, part.message, line
FROM (
    SELECT DISTINCT *, regexp_extract(
        line,
        '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):\d\d:\d\d) UTC \[(\d{1,18})\] '
            || 'user=([^ ]*) db=([^ ]*) app=(.*?) client=([^ ]*) ([A-Z]+):  (.*)$',
        ['time', 'pid', 'user_name', 'db_name', 'app', 'client', 'level', 'message']
    ) AS part
    FROM statement_log
)

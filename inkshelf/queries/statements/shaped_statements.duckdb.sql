-- Cuts each statement into strings, words, numbers and single characters, and counts the values.
WITH tokens AS (
    SELECT line_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
    FROM (
        SELECT line_id, regexp_extract_all(
            statement, '(?s)''(?:[^'']|'''')*''|[A-Za-z_$][A-Za-z0-9_$]*|\d+(?:\.\d+)?|.'
        ) AS pieces
        FROM {{statement_executions}}
    )
), numbered AS (
    SELECT *, regexp_matches(token, '(?s)^(\d|''.)') AS is_value,
        count(*) FILTER (is_value) OVER (PARTITION BY line_id ORDER BY place) AS number
    FROM tokens
), shapes AS (
    SELECT line_id, string_agg(if(is_value, '$' || number, token), '' ORDER BY place) AS shape
    FROM numbered
    GROUP BY line_id
)
SELECT * EXCLUDE (shape),
    trim(regexp_replace(coalesce(shape, ''), '[ \t\r\n]+', ' ', 'g'), ' ') AS fingerprint
FROM {{statement_executions}} LEFT JOIN shapes USING (line_id)

WITH tallies AS (
    SELECT c.*, cells ->> column_name AS value, count(cells) AS uses
    FROM {{declared_checks}} c LEFT JOIN {{checked_rows}} USING (subject)
    GROUP BY ALL
)
SELECT subject, column_name, check_name, severity,
    sum(CASE
        WHEN check_name = 'not_null' AND value IS NULL THEN uses
        WHEN check_name = 'unique' AND value IS NOT NULL AND uses > 1 THEN 1
        WHEN check_name = 'accepted_values' AND NOT list_contains(accepted, value) THEN 1
        ELSE 0
    END)::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS outcome
FROM tallies
GROUP BY subject, column_name, check_name, severity

SELECT subject, column_name, check_name, row_key, severity, cells ->> column_name AS bad_value
FROM {{declared_checks}} JOIN {{checked_rows}} USING (subject)
WHERE (check_name = 'not_null' AND bad_value IS NULL) OR NOT list_contains(accepted, bad_value)
UNION ALL
SELECT 'user_follows', 'rating', 'range', manga_id, 'error', rating::VARCHAR
FROM user_follows
WHERE rating NOT BETWEEN 1 AND 10

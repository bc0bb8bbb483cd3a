WITH staged AS {{stage_statistics}}, merged AS (
    SELECT * FROM {{captured_statistics}}
    WHERE pulled_at > (SELECT max(pulled_at) FROM staged) OR NOT EXISTS (FROM staged)
)
SELECT *, if(manga_id IN (SELECT manga_id FROM staged), 'updated', 'inserted') AS action
FROM merged
UNION ALL
SELECT *, 'kept' FROM staged ANTI JOIN merged USING (manga_id)

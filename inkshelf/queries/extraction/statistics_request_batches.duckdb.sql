SELECT batch_number, count(*) OVER () AS total_batches, count(*)::INTEGER AS id_count,
    list(manga_id ORDER BY manga_id) AS manga_ids
FROM (
    SELECT manga_id, (row_number() OVER (ORDER BY manga_id) + 99) // 100 AS batch_number
    FROM manga_responses
)
GROUP BY batch_number

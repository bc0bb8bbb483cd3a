SELECT sync_id, count(*) AS followed, count(rating) AS rated,
    list(title ORDER BY page_id, record_pos)[1:5] AS preview,
    if(count(*) > 5, '...', '') AS suffix
FROM {{follow_records}}
GROUP BY sync_id

WITH pages AS (
    SELECT DISTINCT sync_id, page_id,
        CASE WHEN json_valid(body) THEN body END AS doc,
        coalesce(json_type(doc, '$.data') = 'ARRAY', false) AS good,
        TRY_CAST(regexp_extract(doc ->> '$.total', {{whole_number}}) AS INTEGER) AS total
    FROM follow_pages
    WHERE endpoint = 'follows'
)
SELECT sync_id, count(*) AS pages, count(*) FILTER (NOT good) AS failed_pages,
    coalesce(sum(json_array_length(doc, '$.data')) FILTER (good), 0)::BIGINT AS collected,
    arg_max(coalesce(total, 0), page_id) FILTER (good) AS declared_total,
    coalesce(collected >= declared_total, false) AS is_complete
FROM pages
GROUP BY sync_id

-- The distinct GET requests with their decoded parameters, the last one given first.
WITH asked AS (
    SELECT DISTINCT path, coalesce(query_string, '') AS query_string
    FROM api_requests
    WHERE method = 'GET'
), split AS (
    SELECT *,
        list_reverse(string_split(regexp_replace(
            replace(replace(query_string, '+', ' '), '%', '%25'), '%25([0-9A-Fa-f]{2})', '%\1', 'g'
        ), '&')) AS pairs,
        [url_decode(split_part(pair, '=', 1)) FOR pair IN pairs] AS names,
        [url_decode(regexp_extract(pair, '(?s)=(.*)', 1)) FOR pair IN pairs] AS texts
    FROM asked
)
SELECT path, query_string,
    nullif(texts[list_position(names, 'status')], '') AS status,
    nullif(texts[list_position(names, 'tag')], '') AS tag,
    nullif(texts[list_position(names, 'content_rating')], '') AS content_rating,
    TRY_CAST(regexp_extract(coalesce(texts[list_position(names, 'limit')], '20'), {{whole_number}})
        AS INTEGER)::BIGINT AS size,
    TRY_CAST(regexp_extract(coalesce(texts[list_position(names, 'offset')], '0'), {{whole_number}})
        AS INTEGER)::BIGINT AS skipped,
    coalesce(size BETWEEN 1 AND 100 AND skipped >= 0, false) AS is_valid
FROM split

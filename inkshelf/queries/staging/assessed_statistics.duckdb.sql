WITH documents AS (
    SELECT manga_id, pulled_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM manga_statistics
), fields AS (
    SELECT *,
        nullif(doc ->> '$.rating.average', '') AS average_text,
        nullif(doc ->> '$.rating.bayesian', '') AS bayesian_text,
        nullif(doc ->> '$.follows', '') AS follows_text,
        nullif(doc ->> '$.comments.repliesCount', '') AS replies_text
    FROM documents
)
SELECT
    manga_id,
    TRY_CAST(average_text AS DECIMAL(5, 2)) AS rating_average,
    TRY_CAST(bayesian_text AS DECIMAL(5, 2)) AS rating_bayesian,
    nullif(json_extract(doc, '$.rating.distribution')::VARCHAR, 'null') AS rating_distribution,
    TRY_CAST(regexp_extract(follows_text, {{whole_number}}) AS INTEGER) AS follows,
    TRY_CAST(regexp_extract(replies_text, {{whole_number}}) AS INTEGER) AS comments_count,
    pulled_at,
    [field FOR field IN [
        CASE WHEN average_text IS NOT NULL AND rating_average IS NULL THEN 'average' END,
        CASE WHEN bayesian_text IS NOT NULL AND rating_bayesian IS NULL THEN 'bayesian' END,
        CASE WHEN follows_text IS NOT NULL AND follows IS NULL THEN 'follows' END,
        CASE WHEN replies_text IS NOT NULL AND comments_count IS NULL THEN 'repliesCount' END
    ] IF field IS NOT NULL] AS bad_fields,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN len(bad_fields) > 0 THEN 'bad_value'
    END AS reason
FROM fields

-- The elements of the data lists in a table named pages.
WITH bodies AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.data[*]') AS data
    FROM (SELECT DISTINCT * FROM pages)
), elements AS (
    SELECT * EXCLUDE (body, data),
        unnest(data) AS record,
        (generate_subscripts(data, 1) - 1)::INTEGER AS record_pos
    FROM bodies
)
SELECT *,
    record ->> '$.id' AS record_id,
    [r ->> '$.id' FOR r IN json_extract(record, '$.relationships[*]')
        IF (r ->> '$.type') = 'manga'][1] AS parent_id,
    TRY_CAST(regexp_extract(record ->> '$.attributes.createdAt', {{iso_time}}) AS TIMESTAMPTZ)
        AS created_at
FROM elements

WITH documents AS (
    SELECT chapter_id, pulled_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM chapter_responses
), fields AS (
    SELECT *,
        doc ->> '$.attributes.isUnavailable' AS unavailable_text,
        doc ->> '$.attributes.pages' AS pages_text,
        doc ->> '$.attributes.publishAt' AS published_text,
        doc ->> '$.attributes.readableAt' AS readable_text,
        doc ->> '$.attributes.createdAt' AS created_text,
        doc ->> '$.attributes.updatedAt' AS updated_text,
        json_extract(doc, '$.relationships[*]') AS related
    FROM documents
)
SELECT
    chapter_id,
    [r ->> '$.id' FOR r IN related IF (r ->> '$.type') = 'manga'][1] AS manga_id,
    doc ->> '$.attributes.volume' AS volume,
    nullif(doc ->> '$.attributes.chapter', '') AS chapter_number,
    nullif(doc ->> '$.attributes.title', '') AS title,
    doc ->> '$.attributes.translatedLanguage' AS language,
    CASE unavailable_text WHEN 'true' THEN true WHEN 'false' THEN false END AS is_unavailable,
    TRY_CAST(regexp_extract(pages_text, {{whole_number}}) AS INTEGER) AS pages,
    [r ->> '$.attributes.name' FOR r IN related
        IF (r ->> '$.type') = 'scanlation_group' AND json_exists(r, '$.attributes.name')][1]
        AS scanlation_group,
    TRY_CAST(regexp_extract(published_text, {{iso_time}}) AS TIMESTAMPTZ) AS published_at,
    TRY_CAST(regexp_extract(readable_text, {{iso_time}}) AS TIMESTAMPTZ) AS readable_at,
    TRY_CAST(regexp_extract(created_text, {{iso_time}}) AS TIMESTAMPTZ) AS created_at_source,
    TRY_CAST(regexp_extract(updated_text, {{iso_time}}) AS TIMESTAMPTZ) AS updated_at_source,
    nullif(doc ->> '$.attributes.externalUrl', '') AS external_url,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ingested_at,
    pulled_at,
    [field FOR field IN [
        CASE WHEN created_text IS NOT NULL AND created_at_source IS NULL THEN 'createdAt' END,
        CASE WHEN unavailable_text IS NOT NULL AND is_unavailable IS NULL THEN 'isUnavailable' END,
        CASE WHEN pages_text IS NOT NULL AND pages IS NULL THEN 'pages' END,
        CASE WHEN published_text IS NOT NULL AND published_at IS NULL THEN 'publishAt' END,
        CASE WHEN readable_text IS NOT NULL AND readable_at IS NULL THEN 'readableAt' END,
        CASE WHEN updated_text IS NOT NULL AND updated_at_source IS NULL THEN 'updatedAt' END
    ] IF field IS NOT NULL] AS bad_fields,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN (doc ->> '$.id') IS DISTINCT FROM chapter_id THEN 'bad_id'
        WHEN len(bad_fields) > 0 THEN 'bad_value'
    END AS reason
FROM fields

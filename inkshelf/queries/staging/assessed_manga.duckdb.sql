WITH documents AS (
    SELECT manga_id, pulled_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM manga_responses
), fields AS (
    SELECT *,
        nullif(doc ->> '$.attributes.year', '') AS year_text,
        doc ->> '$.attributes.createdAt' AS created_text,
        doc ->> '$.attributes.updatedAt' AS updated_text,
        coalesce(json_extract(doc, '$.relationships[*]'), []) AS related
    FROM documents
)
SELECT
    manga_id,
    'catalog' AS source,
    coalesce(doc ->> '$.attributes.title.en', doc ->> '$.attributes.title."ja-ro"') AS title,
    doc ->> '$.attributes.title."ja-ro"' AS title_japanese,
    nullif(json_extract(doc, '$.attributes.altTitles')::VARCHAR, 'null') AS alt_titles,
    coalesce(doc ->> '$.attributes.description.en', doc ->> '$.attributes.description.ja')
        AS description,
    doc ->> '$.attributes.originalLanguage' AS original_language,
    doc ->> '$.attributes.status' AS status,
    TRY_CAST(regexp_extract(year_text, {{whole_number}}) AS INTEGER) AS year,
    doc ->> '$.attributes.contentRating' AS content_rating,
    (
        SELECT coalesce(list_sort(list(DISTINCT tag ->> '$.attributes.name.en')), [])
        FROM unnest(json_extract(doc, '$.attributes.tags[*]')) AS t(tag)
        WHERE json_exists(tag, '$.attributes.name.en')
    ) AS tags,
    [r ->> '$.attributes.name' FOR r IN related
        IF (r ->> '$.type') = 'author' AND json_exists(r, '$.attributes.name')] AS authors,
    [r ->> '$.attributes.name' FOR r IN related
        IF (r ->> '$.type') = 'artist' AND json_exists(r, '$.attributes.name')] AS artists,
    'https://uploads.catalog.example/covers/' || manga_id || '/'
        || ([r FOR r IN related IF (r ->> '$.type') = 'cover_art'][1] ->> '$.attributes.fileName')
        AS cover_url,
    TRY_CAST(regexp_extract(created_text, {{iso_time}}) AS TIMESTAMPTZ) AS created_at_source,
    TRY_CAST(regexp_extract(updated_text, {{iso_time}}) AS TIMESTAMPTZ) AS updated_at_source,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ingested_at,
    pulled_at,
    [field FOR field IN [
        CASE WHEN created_text IS NOT NULL AND created_at_source IS NULL THEN 'createdAt' END,
        CASE WHEN updated_text IS NOT NULL AND updated_at_source IS NULL THEN 'updatedAt' END,
        CASE WHEN year_text IS NOT NULL AND year IS NULL THEN 'year' END
    ] IF field IS NOT NULL] AS bad_fields,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN (doc ->> '$.id') IS DISTINCT FROM manga_id THEN 'bad_id'
        WHEN len(bad_fields) > 0 THEN 'bad_value'
    END AS reason
FROM fields

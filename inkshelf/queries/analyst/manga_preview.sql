-- Typed manga straight from the raw documents. Invalid documents are left out.
WITH parsed AS (
    -- The one-row lateral view keeps Spark from parsing again for each filter below.
    SELECT manga_id, doc.id, doc.attributes AS attrs, doc.relationships
    FROM manga_responses
    LATERAL VIEW inline(array(try_variant_get(
        -- The member behind the payload is lost if text trails the document.
        try_parse_json('{"doc":' || payload || ',"whole":true}'),
        '$',
        'struct<whole:boolean, doc:struct<
            id:string,
            attributes:struct<
                title:map<string,string>, altTitles:variant, description:map<string,string>,
                originalLanguage:string, status:string, year:string, contentRating:string,
                tags:array<struct<attributes:struct<name:map<string,string>>>>,
                createdAt:string, updatedAt:string>,
            relationships:array<struct<type:string, attributes:map<string,string>>>>>'
    ))) AS whole, doc
    -- Text that closes or extends that object cannot also be the only element of an array.
    WHERE whole AND json_array_length('[' || payload || ']') = 1
)
SELECT
    manga_id,
    'catalog' AS source,
    coalesce(attrs.title['en'], attrs.title['ja-ro']) AS title,
    attrs.title['ja-ro'] AS title_japanese,
    nullif(to_json(attrs.altTitles), 'null') AS alt_titles,
    coalesce(attrs.description['en'], attrs.description['ja']) AS description,
    attrs.originalLanguage AS original_language,
    attrs.status,
    try_cast(attrs.year AS int) AS year,
    attrs.contentRating AS content_rating,
    array_sort(array_distinct(transform(
        filter(ifnull(attrs.tags.attributes.name, array()), names -> map_contains_key(names, 'en')),
        names -> names['en']
    ))) AS tags,
    transform(
        filter(
            ifnull(relationships, array()),
            related -> related.type = 'author' AND map_contains_key(related.attributes, 'name')
        ),
        related -> related.attributes['name']
    ) AS authors,
    times[0] AS created_at_source,
    times[1] AS updated_at_source
FROM parsed
LATERAL VIEW explode(array(transform(
    array(attrs.createdAt, attrs.updatedAt),
    written -> CASE
        WHEN written RLIKE r'^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z'
        THEN try_cast(regexp_replace(written, r'T\d\d:\d\d(?!:)', '$0:00') AS timestamp)
    END
))) AS times
WHERE id = manga_id
    AND (ifnull(attrs.year, '') = '' OR try_cast(attrs.year AS int) IS NOT NULL)
    AND (attrs.createdAt IS NULL OR times[0] IS NOT NULL)
    AND (attrs.updatedAt IS NULL OR times[1] IS NOT NULL)

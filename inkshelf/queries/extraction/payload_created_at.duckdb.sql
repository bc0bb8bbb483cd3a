-- The creation time in a column named payload.
TRY_CAST(regexp_extract(
    (CASE WHEN json_valid(payload) THEN payload END) ->> '$.attributes.createdAt', {{iso_time}}
) AS TIMESTAMPTZ)

-- Every listed follow that has an id, with its title and its sync's rating.
WITH pages AS (
    FROM follow_pages WHERE endpoint = 'follows'
), listed AS (
    SELECT sync_id, page_id, record_pos, record_id AS manga_id,
        json_extract_string(record, '$.attributes.title.*') AS titles,
        coalesce(
            nullif(record ->> '$.attributes.title.en', ''),
            nullif(record ->> '$.attributes.title."ja-ro"', ''),
            if(len(titles) > 0, titles[1], 'Unknown')
        ) AS title
    FROM {{page_records}}
    WHERE record_id IS NOT NULL
)
SELECT l.*, r.rating, r.rated_at, r.is_readable
FROM listed l LEFT JOIN {{extract_personal_ratings}} r USING (sync_id, manga_id)

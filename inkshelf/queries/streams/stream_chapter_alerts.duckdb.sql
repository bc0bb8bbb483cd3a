WITH unseen AS (
    FROM {{chapter_copies}} ANTI JOIN chapter_responses USING (chapter_id)
)
SELECT DISTINCT manga_id, chapter_id, 'New chapter: ' || manga_title AS message_title,
    'https://catalog.example/chapter/' || chapter_id AS url
FROM (WITH chapter_responses AS (FROM unseen) SELECT * FROM {{followed_chapters}})

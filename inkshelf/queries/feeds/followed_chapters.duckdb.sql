-- The chapters that the feed may announce at all.
SELECT c.*, f.title AS manga_title
FROM {{stage_chapters}} c JOIN user_follows f USING (manga_id)
WHERE c.is_unavailable IS NOT TRUE

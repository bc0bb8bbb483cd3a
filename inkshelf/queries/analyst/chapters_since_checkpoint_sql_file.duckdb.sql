SELECT manga_id, count(*) AS chapters, max(pulled_at) AS newest_pull,
    {{chapter_feed_checkpoint}} AS checkpoint_at
FROM chapter_responses
WHERE pulled_at > ALL {{chapter_feed_checkpoint}}
GROUP BY manga_id

WITH gains AS (
    SELECT manga_id, m.title, o.follows AS old_follows, n.follows AS new_follows,
        n.follows::BIGINT - o.follows AS follows_gain,
        (n.rating_bayesian - o.rating_bayesian)::DECIMAL(6, 2) AS rating_change
    FROM {{stage_statistics}} o
    JOIN {{captured_statistics}} n USING (manga_id)
    LEFT JOIN {{stage_manga}} m USING (manga_id)
    WHERE n.pulled_at > o.pulled_at AND follows_gain IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY follows_gain DESC, manga_id))::INTEGER AS list_pos, *
FROM gains
QUALIFY list_pos <= 100

-- Per manga, the raw chapters pulled since the checkpoint of the job given as job_name.
-- A job without a checkpoint has seen nothing yet, so it gets them all.
WITH job AS (
    SELECT max(last_pulled_at) AS checkpoint_at FROM job_checkpoints WHERE job_name = :job_name
)
SELECT
    manga_id,
    count(*) AS chapters,
    max(pulled_at) AS newest_pull,
    (SELECT checkpoint_at FROM job) AS checkpoint_at
FROM chapter_responses
WHERE pulled_at > (SELECT checkpoint_at FROM job) OR (SELECT checkpoint_at FROM job) IS NULL
GROUP BY manga_id

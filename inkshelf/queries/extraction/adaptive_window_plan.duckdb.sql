-- Halves step by step, counting each window afresh.
WITH RECURSIVE bounds AS (
    SELECT epoch_us(TIMESTAMP '2018-01-01') AS first_us, epoch_us(TIMESTAMP '2025-07-01') AS end_us,
        3600000000 AS hour_us
), times AS MATERIALIZED (
    SELECT coalesce(epoch_us({{payload_created_at}}), (SELECT first_us FROM bounds)) AS us
    FROM chapter_responses
), roots AS (
    SELECT unnest([10000, 100]) AS cap, low, least(low + 168 * hour_us, end_us) AS high
    FROM (SELECT *, unnest(range(first_us, end_us, 168 * hour_us)) AS low FROM bounds)
), windows AS (
    SELECT cap, low, high, 0 AS depth,
        (SELECT count(*) FROM times WHERE us >= low AND us < high) AS records
    FROM roots
    UNION ALL
    SELECT cap, half[1], half[2], depth + 1,
        (SELECT count(*) FROM times WHERE us >= half[1] AND us < half[2])
    FROM (
        SELECT cap, depth, unnest([[low, (low + high) // 2], [(low + high) // 2, high]]) AS half
        FROM windows
        WHERE records >= cap AND high - low > (SELECT hour_us FROM bounds)
    )
)
SELECT cap, make_timestamptz(low) AS window_start, make_timestamptz(high) AS window_end, depth,
    records, records >= cap AS too_large
FROM windows
WHERE records < cap OR high - low <= (SELECT hour_us FROM bounds)

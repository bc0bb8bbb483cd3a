-- Parentheses that open no subquery are dropped with their content, from the inside out.
WITH opened AS (
    SELECT *, regexp_replace(lower(fingerprint), '\( ?(select|with)\b', ' \1', 'g') AS shape FROM {{shaped_statements}}
), stripped AS (
    SELECT *, list_reduce(
        list_prepend(shape, regexp_extract_all(shape, '\(')),
        lambda text, _: regexp_replace(text, '\w*\([^()]*\)|distinct from|"(where|limit)"', '?', 'g')
    ) AS words
    FROM opened
    WHERE regexp_matches(shape, '\bselect\b')
)
SELECT user_name, app,
    replace(regexp_extract(words, '\bfrom (("[^"]+"|[a-z_]\w*)(\.("[^"]+"|[a-z_]\w*))*)', 1), '"', '') AS table_name,
    count(*) AS statements, sum(duration_ms)::DECIMAL(28, 3) AS total_ms, max(logged_at) AS last_run_at
FROM stripped
WHERE table_name != '' AND NOT regexp_matches(words, '\b(where|limit)\b')
GROUP BY ALL

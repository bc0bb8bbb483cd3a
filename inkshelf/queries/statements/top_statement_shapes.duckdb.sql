SELECT (row_number() OVER (ORDER BY total_exec_time DESC, entry_id))::INTEGER AS list_pos,
    entry_id, query, calls, round(total_exec_time, 2) AS total_ms, round(mean_exec_time, 2) AS mean_ms,
    row_count
FROM statement_stats
WHERE NOT contains(query, 'pg_stat_statements')
QUALIFY list_pos <= 10

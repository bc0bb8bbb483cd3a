SELECT (row_number() OVER (ORDER BY shared_blks_read DESC, entry_id))::INTEGER AS list_pos,
    entry_id, query, calls, shared_blks_hit, shared_blks_read,
    (((2000 * hits + blocks) // nullif(2 * blocks, 0))::DECIMAL(24, 0) * 0.1)::DECIMAL(24, 1)
        AS cache_hit_pct
FROM (SELECT *, shared_blks_hit::HUGEINT AS hits, hits + shared_blks_read AS blocks FROM statement_stats)
QUALIFY list_pos <= 10

"""Column expressions that do not read tables, shuffle or depend on the session time zone."""

SELECT * FROM {{statement_executions}} WHERE duration_ms >= 1000

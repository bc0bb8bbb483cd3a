SELECT * EXCLUDE (error_message) FROM {{paired_statements}}

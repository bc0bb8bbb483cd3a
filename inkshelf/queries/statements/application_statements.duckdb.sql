SELECT * EXCLUDE (log_file, pid, app) FROM {{paired_statements}} WHERE app = 'dashboards'

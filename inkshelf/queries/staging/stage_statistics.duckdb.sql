SELECT * EXCLUDE (reason, bad_fields) FROM {{assessed_statistics}} WHERE reason IS NULL

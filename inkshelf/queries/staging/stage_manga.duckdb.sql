SELECT * EXCLUDE (reason, bad_fields) FROM {{assessed_manga}} WHERE reason IS NULL

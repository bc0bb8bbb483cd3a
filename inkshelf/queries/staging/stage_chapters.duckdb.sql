SELECT * EXCLUDE (reason, bad_fields) FROM {{assessed_chapters}} WHERE reason IS NULL

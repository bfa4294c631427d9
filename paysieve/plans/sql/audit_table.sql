SELECT * EXCLUDE (write_id, known_version)
FROM {{current_writes}}

SELECT DISTINCT * EXCLUDE (seq) FROM primary_rows WHERE time IS NOT NULL

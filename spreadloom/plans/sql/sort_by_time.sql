SELECT * FROM stored_rows ORDER BY ALL NULLS FIRST

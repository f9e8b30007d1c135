SELECT * FROM secondary_rows WHERE date_trunc('minute', time) BETWEEN '2024-01-01' AND '2025-01-31'

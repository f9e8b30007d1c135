SELECT * FROM primary_rows WHERE time >= '2024-01-01' AND time < '2025-02-01'

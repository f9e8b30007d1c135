SELECT * FROM public_rows WHERE time BETWEEN '2024-01-01' AND '2025-01-31'

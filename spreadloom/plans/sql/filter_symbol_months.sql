SELECT symbol, * EXCLUDE (symbol)
FROM primary_rows SEMI JOIN instruments USING (symbol)
WHERE strftime(time, '%Y-%m') BETWEEN '2024-01' AND '2025-01'

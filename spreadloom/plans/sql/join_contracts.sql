SELECT symbol, * EXCLUDE (symbol)
FROM public_rows JOIN instruments USING (symbol)
WHERE time IS NOT NULL

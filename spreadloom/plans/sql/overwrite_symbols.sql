SELECT * FROM terminal_batch
UNION ALL
SELECT * FROM stored_bars ANTI JOIN terminal_batch USING (symbol)

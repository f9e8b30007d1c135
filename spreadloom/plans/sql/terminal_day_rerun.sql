WITH rerun AS (
    SELECT * EXCLUDE (seq, instant) FROM priced_terminal_bars WHERE instant BETWEEN '2024-12-30' AND '2024-12-31'
)
SELECT 'dataset' AS origin, * FROM rerun
UNION ALL
SELECT 'dataset', * FROM stored_bars ANTI JOIN rerun USING (symbol)
UNION ALL
SELECT 'table', * FROM stored_bars

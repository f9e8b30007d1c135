WITH versions AS (
    SELECT *, date_trunc('minute', time) AS minute, [open, high, low, close, tick_volume] AS content
    FROM public_rows
    WHERE time IS NOT NULL
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY symbol, minute ORDER BY time, seq)
)
SELECT symbol, minute, row_number() OVER deliveries AS version_no, seq, open, high, low, close, tick_volume AS vol,
       lead(seq) OVER deliveries AS replaced_by
FROM versions
WINDOW deliveries AS (PARTITION BY symbol, minute ORDER BY time, seq)

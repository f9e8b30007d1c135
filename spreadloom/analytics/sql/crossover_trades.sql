WITH signals AS (
    SELECT *, avg(close) OVER (series ROWS 4 PRECEDING) / avg(close) OVER (series ROWS 19 PRECEDING) AS ratio,
           CASE WHEN ratio > 1.000000001 THEN 1 WHEN ratio < 0.999999999 THEN -1 END AS side
    FROM usable_bars JOIN instruments USING (symbol)
    WINDOW series AS (PARTITION BY symbol ORDER BY minute)
    QUALIFY row_number() OVER series >= 20 AND side IS NOT NULL
),
flips AS (FROM signals QUALIFY side IS DISTINCT FROM lag(side) OVER (PARTITION BY symbol ORDER BY minute))
SELECT symbol, minute AS entry_minute, lead(minute) OVER series AS exit_minute, side,
       side * contract * (lead(close) OVER series - close) AS gross,
       (spread + lead(spread) OVER series) / 2 AS cost, gross - cost AS net
FROM flips
WINDOW series AS (PARTITION BY symbol ORDER BY minute)
QUALIFY exit_minute IS NOT NULL

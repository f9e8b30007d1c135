WITH grid AS (
    SELECT *, unnest([20, 50, 100, 200]) AS slow
    FROM (SELECT *, unnest([3, 5, 10, 15]) AS fast FROM usable_bars JOIN instruments USING (symbol))
),
signals AS (
    SELECT *,
           avg(close) OVER (series ROWS fast - 1 PRECEDING) / avg(close) OVER (series ROWS slow - 1 PRECEDING) AS ratio,
           CASE WHEN ratio > 1.000000001 THEN 1 WHEN ratio < 0.999999999 THEN -1 END AS side
    FROM grid
    WINDOW series AS (PARTITION BY symbol, fast, slow ORDER BY minute)
    QUALIFY row_number() OVER series >= slow AND side IS NOT NULL
),
flips AS (FROM signals QUALIFY side IS DISTINCT FROM lag(side) OVER (PARTITION BY symbol, fast, slow ORDER BY minute)),
results AS (
    SELECT symbol, fast, slow,
           side * contract * (lead(close) OVER series - close) - (spread + lead(spread) OVER series) / 2 AS earned
    FROM flips
    WINDOW series AS (PARTITION BY symbol, fast, slow ORDER BY minute)
)
SELECT symbol, fast, slow, count(earned) AS trades, coalesce(sum(earned), 0) AS net
FROM (SELECT DISTINCT symbol, fast, slow FROM grid) LEFT JOIN results USING (symbol, fast, slow)
GROUP BY ALL

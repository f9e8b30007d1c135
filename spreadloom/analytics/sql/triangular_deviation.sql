WITH pairs AS (
    SELECT *, symbol[1:3] AS base, symbol[4:6] AS quoted
    FROM sound_bars
    WHERE regexp_full_match(symbol, '[A-Z]{6}') AND base != quoted
)
SELECT xy.symbol AS leg_1, yz.symbol AS leg_2, xz.symbol AS cross_symbol, xy.minute::DATE AS bar_date,
       count(*) AS minutes,
       avg(10000 * abs(xy.close * yz.close / xz.close - 1)) AS mean_bps,
       max(10000 * abs(xy.close * yz.close / xz.close - 1)) AS max_bps
FROM pairs xy
JOIN pairs yz ON yz.minute = xy.minute AND yz.base = xy.quoted
JOIN pairs xz ON xz.minute = xy.minute AND xz.base = xy.base AND xz.quoted = yz.quoted
GROUP BY ALL

WITH RECURSIVE moves AS (
    SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY minute) AS change,
           greatest(change, 0) AS gain, greatest(-change, 0) AS loss
    FROM sound_bars
),
smoothed AS (
    SELECT symbol, max(bar_no) AS bar_no, avg(gain) AS gains, avg(loss) AS losses
    FROM moves WHERE bar_no BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT moves.symbol, moves.bar_no, (13 * gains + gain) / 14, (13 * losses + loss) / 14
    FROM smoothed JOIN moves ON moves.symbol = smoothed.symbol AND moves.bar_no = smoothed.bar_no + 1
)
SELECT symbol, minute, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi
FROM sound_bars LEFT JOIN smoothed USING (symbol, bar_no)

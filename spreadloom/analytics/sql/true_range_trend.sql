WITH RECURSIVE moves AS (
    SELECT symbol, bar_no, greatest(high, lag(close) OVER series) - least(low, lag(close) OVER series) AS true_range,
           high - lag(high) OVER series AS up, lag(low) OVER series - low AS down,
           if(up > down AND up > 0, up, 0) AS plus_move, if(down > up AND down > 0, down, 0) AS minus_move
    FROM sound_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY minute)
),
smoothed AS (
    SELECT symbol, max(bar_no) AS bar_no, avg(true_range) AS atr, avg(plus_move) AS rising, avg(minus_move) AS falling
    FROM moves WHERE bar_no BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT moves.symbol, moves.bar_no,
           (13 * atr + true_range) / 14, (13 * rising + plus_move) / 14, (13 * falling + minus_move) / 14
    FROM smoothed JOIN moves ON moves.symbol = smoothed.symbol AND moves.bar_no = smoothed.bar_no + 1
),
directed AS (
    SELECT *, if(rising + falling = 0, 0, 100 * abs(rising - falling) / (rising + falling)) AS dx FROM smoothed
),
trend AS (
    SELECT symbol, max(bar_no) AS bar_no, avg(dx) AS adx
    FROM directed WHERE bar_no <= 28 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT directed.symbol, directed.bar_no, (13 * adx + dx) / 14
    FROM trend JOIN directed ON directed.symbol = trend.symbol AND directed.bar_no = trend.bar_no + 1
)
SELECT symbol, minute, atr, adx
FROM sound_bars LEFT JOIN directed USING (symbol, bar_no) LEFT JOIN trend USING (symbol, bar_no)

WITH RECURSIVE accepted AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS bar_no
    FROM (
        FROM terminal_bar_rows
        WHERE close > 0 AND isfinite(close)
        WINDOW earlier AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY coalesce(time > max(time) OVER earlier, true)
    )
),
averages AS (
    SELECT bar_no, symbol, time, seq, close, close AS ema_12, close AS ema_26 FROM accepted WHERE bar_no = 1
    UNION ALL
    SELECT bar.bar_no, bar.symbol, bar.time, bar.seq, bar.close,
           ema_12 + (bar.close - ema_12) * 2 / 13, ema_26 + (bar.close - ema_26) * 2 / 27
    FROM averages JOIN accepted bar ON bar.symbol = averages.symbol AND bar.bar_no = averages.bar_no + 1
)
SELECT * EXCLUDE (bar_no) FROM averages

SELECT *, open - lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS opening_gap
FROM (
    SELECT symbol, local_time::DATE + (hour(local_time) >= 17)::INT AS trade_date, arg_min(open, minute) AS open,
           max(high) AS high, min(low) AS low, arg_max(close, minute) AS close, count(*) AS bars
    FROM (SELECT *, timezone('America/New_York', timezone('UTC', minute)) AS local_time FROM sound_bars)
    GROUP BY ALL
)

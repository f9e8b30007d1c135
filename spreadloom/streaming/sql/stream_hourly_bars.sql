SELECT symbol, date_trunc('hour', minute) AS hour_start, arg_min(open, minute) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, minute) AS close, count(*) AS bars,
       sum(coalesce(tick_volume, 0))::BIGINT AS tick_volume
FROM sound_bars
GROUP BY ALL

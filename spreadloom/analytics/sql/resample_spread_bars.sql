SELECT symbol, frame_minutes, time_bucket(to_minutes(frame_minutes), minute) AS period_start,
       arg_min(open, minute) AS open, max(high) AS high, min(low) AS low, arg_max(close, minute) AS close,
       count(*) AS bars, sum(coalesce(tick_volume, 0))::BIGINT AS tick_volume, avg(spread) AS spread
FROM (SELECT *, unnest([5, 15, 60, 240, 1440]) AS frame_minutes FROM usable_bars)
GROUP BY ALL

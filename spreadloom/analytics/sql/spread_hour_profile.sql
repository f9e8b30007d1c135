SELECT symbol, coalesce(day_no, -1)::INT AS day_of_week, coalesce(hour_no, -1)::INT AS hour_of_day, count(*) AS bars,
       avg(spread) AS mean_spread, max(spread) AS max_spread, sum(coalesce(tick_volume, 0))::BIGINT AS tick_volume
FROM (SELECT *, isodow(minute) AS day_no, hour(minute) AS hour_no FROM usable_bars)
GROUP BY symbol, CUBE (day_no, hour_no)

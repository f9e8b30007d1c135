SELECT symbol, strftime(minute, '%Y-%m') AS bar_month,
       row_number() OVER (PARTITION BY symbol, bar_month ORDER BY spread DESC, minute)::INT AS place,
       minute, spread, tick_volume
FROM usable_bars
QUALIFY place <= 10

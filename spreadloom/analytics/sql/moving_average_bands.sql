SELECT symbol, minute,
       if(bar_no >= 20, avg(close) OVER last_20, NULL) AS sma_20,
       if(bar_no >= 50, avg(close) OVER last_50, NULL) AS sma_50,
       sma_20 + 2 * stddev_pop(close) OVER last_20 AS upper_band,
       sma_20 - 2 * stddev_pop(close) OVER last_20 AS lower_band
FROM sound_bars
WINDOW last_20 AS (PARTITION BY symbol ORDER BY minute ROWS 19 PRECEDING),
       last_50 AS (PARTITION BY symbol ORDER BY minute ROWS 49 PRECEDING)

WITH channel AS (
    SELECT *, if(bar_no >= 14, max(high) OVER last_14, NULL) AS channel_high,
           if(bar_no >= 14, min(low) OVER last_14, NULL) AS channel_low,
           if(channel_high = channel_low, 50, 100 * (close - channel_low) / (channel_high - channel_low)) AS percent_k
    FROM sound_bars
    WINDOW last_14 AS (PARTITION BY symbol ORDER BY minute ROWS 13 PRECEDING)
)
SELECT symbol, minute, channel_high, channel_low, percent_k,
       if(bar_no >= 16, avg(percent_k) OVER (series ROWS 2 PRECEDING), NULL) AS percent_d,
       CASE WHEN close > lag(channel_high) OVER series THEN 1
            WHEN close < lag(channel_low) OVER series THEN -1
            WHEN bar_no >= 15 THEN 0 END AS breakout
FROM channel
WINDOW series AS (PARTITION BY symbol ORDER BY minute)

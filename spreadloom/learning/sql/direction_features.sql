SELECT bar.symbol, bar.minute, bar.log_return AS return_1, ln(bar.close / five.close) AS return_5,
       ln(bar.close / fifteen.close) AS return_15, ln(bar.close / bar.open) AS body,
       ln(bar.high / bar.low) AS bar_range,
       sqrt(avg(bar.log_return ** 2) OVER (
           PARTITION BY bar.symbol ORDER BY bar.minute RANGE INTERVAL 29 MINUTE PRECEDING
       )) AS volatility_30,
       hour(bar.minute)::INT AS hour_of_day, (later.close > bar.close)::INT AS up
FROM bar_returns bar
LEFT JOIN sound_bars five ON five.symbol = bar.symbol AND five.minute = bar.minute - INTERVAL 5 MINUTE
LEFT JOIN sound_bars fifteen ON fifteen.symbol = bar.symbol AND fifteen.minute = bar.minute - INTERVAL 15 MINUTE
LEFT JOIN sound_bars later ON later.symbol = bar.symbol AND later.minute = bar.minute + INTERVAL 1 MINUTE

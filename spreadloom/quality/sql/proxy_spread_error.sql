SELECT symbol, count(*) AS minutes, avg(tick_spread) AS mean_tick_spread, avg(proxy) AS mean_proxy,
       avg(abs(proxy - tick_spread)) AS mean_abs_error, sqrt(avg((proxy - tick_spread) ** 2)) AS root_mean_square_error
FROM (
    SELECT symbol, minute, contract * (high - low) AS proxy, contract * avg(ask - bid) AS tick_spread
    FROM sound_bars JOIN primary_quotes USING (symbol, minute) JOIN instruments USING (symbol)
    GROUP BY symbol, minute, contract, high, low
)
GROUP BY symbol

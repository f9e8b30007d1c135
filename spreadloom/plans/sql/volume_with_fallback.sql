WITH serving AS (SELECT symbol, min(feed) AS feed FROM tick_minutes WHERE feed != 'terminal' GROUP BY symbol)
SELECT symbol, minute, tick_volume, tick_count, if(feed IS NULL, 0, coalesce(tick_volume, tick_count, 0)) AS volume
FROM latest_public_bars
LEFT JOIN serving USING (symbol)
LEFT JOIN tick_minutes USING (symbol, feed, minute)

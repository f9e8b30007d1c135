SELECT symbol,
       if(count(time) = 0, 'skipped', coalesce(max(feed), 'none')) AS tick_source,
       count(time) AS bars,
       count(*) FILTER (is_proxy) AS proxy_bars,
       count(time) - count(is_stored) AS new_rows
FROM instruments
LEFT JOIN explained_public_batch USING (symbol)
LEFT JOIN (SELECT DISTINCT symbol, time, true AS is_stored FROM stored_bars) USING (symbol, time)
GROUP BY symbol

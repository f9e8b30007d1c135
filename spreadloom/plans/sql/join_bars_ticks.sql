SELECT minute, symbol, * EXCLUDE (symbol, minute, feed)
FROM latest_public_bars LEFT JOIN (FROM tick_minutes WHERE feed = 'primary') USING (symbol, minute)

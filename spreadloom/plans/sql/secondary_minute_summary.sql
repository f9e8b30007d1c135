SELECT * EXCLUDE (feed, avg_bid, avg_ask) FROM range_tick_minutes WHERE feed = 'secondary'

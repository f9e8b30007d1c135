SELECT * EXCLUDE (feed) FROM range_tick_minutes WHERE feed = 'primary'

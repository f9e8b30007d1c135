SELECT * EXCLUDE (feed, tick_vol_sum) FROM tick_minutes WHERE feed = 'terminal'

SELECT * EXCLUDE (feed) FROM tick_minutes WHERE feed = 'terminal'

SELECT symbol, feed AS tick_source, minute, spread_tick, tick_count
FROM range_tick_minutes JOIN tick_sources USING (symbol, feed)

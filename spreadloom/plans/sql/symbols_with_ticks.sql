SELECT symbol, feed AS tick_source FROM tick_sources

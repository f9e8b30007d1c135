"""Analytics on cleaned bars and quotes: derived bars, trading costs, indicators and cross-symbol relationships."""

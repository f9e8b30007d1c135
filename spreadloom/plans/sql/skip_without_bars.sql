SELECT symbol FROM instruments ANTI JOIN range_latest_bars USING (symbol)

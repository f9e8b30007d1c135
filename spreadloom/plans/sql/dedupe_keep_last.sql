SELECT * FROM latest_public_bars

SELECT symbol, minute, coalesce(vendor.open, terminal.open) AS open, coalesce(vendor.high, terminal.high) AS high,
       coalesce(vendor.low, terminal.low) AS low, coalesce(vendor.close, terminal.close) AS close,
       terminal.close - vendor.close AS close_diff,
       CASE WHEN terminal.close IS NULL THEN 'public_only'
            WHEN vendor.close IS NULL THEN 'terminal_only'
            WHEN abs(close_diff) > 0.0001 * vendor.close THEN 'differ'
            ELSE 'agree' END AS status
FROM sound_bars vendor FULL JOIN (FROM feed_bars WHERE feed = 'terminal') terminal USING (symbol, minute)

WITH checked AS (
    SELECT seq, symbol, datetime,
           CASE WHEN datetime IS NULL THEN 'no_time'
                WHEN contract IS NULL THEN 'unlisted'
                WHEN (open > 0 AND high > 0 AND low > 0 AND close > 0
                      AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) IS NOT TRUE
                THEN 'bad_price'
                WHEN least(open, close) < low OR greatest(open, close) > high THEN 'bad_range'
                WHEN vol < 0 THEN 'bad_volume'
                WHEN datetime % 60000 != 0 THEN 'off_minute' END AS flaw
    FROM public_bars LEFT JOIN instruments USING (symbol)
)
SELECT seq, symbol,
       coalesce(flaw, if(seq < max(seq) OVER (PARTITION BY symbol, datetime, flaw), 'superseded', 'ok')) AS verdict
FROM checked

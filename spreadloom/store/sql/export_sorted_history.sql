SELECT symbol,
       row_number() OVER (
           PARTITION BY symbol
           ORDER BY time NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
                    tick_volume NULLS FIRST, spread NULLS FIRST
       ) AS row_no,
       * EXCLUDE (symbol)
FROM stored_rows

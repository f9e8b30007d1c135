WITH signals AS (
    SELECT symbol, minute, contract,
           CASE WHEN close > max(high) OVER earlier THEN 1 WHEN close < min(low) OVER earlier THEN -1 END AS side
    FROM sound_bars JOIN instruments USING (symbol)
    WINDOW earlier AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY bar_no >= 15 AND side IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time, seq) AS quote_no FROM primary_quotes),
entries AS (
    SELECT signals.*, min(quote_no) AS entry_no, arg_min(seq, quote_no) AS entry_seq,
           arg_min(if(side = 1, ask, bid), quote_no) AS entry_price
    FROM signals
    LEFT JOIN numbered ON numbered.symbol = signals.symbol AND numbered.minute = signals.minute + INTERVAL 1 MINUTE
    GROUP BY ALL
),
exits AS (
    SELECT symbol, entries.minute, arg_min(seq, quote_no) AS exit_seq,
           arg_min(if(side = 1, bid, ask), quote_no) AS exit_price
    FROM entries JOIN numbered USING (symbol)
    WHERE quote_no > entry_no
      AND (if(side = 1, bid, ask) >= 1.001::DOUBLE * entry_price
           OR if(side = 1, bid, ask) <= 0.999::DOUBLE * entry_price)
    GROUP BY ALL
)
SELECT symbol, minute, side,
       CASE WHEN entry_seq IS NULL THEN 'unfilled' WHEN exit_seq IS NULL THEN 'open'
            WHEN side * (exit_price - entry_price) > 0 THEN 'target' ELSE 'stop' END AS outcome,
       entry_seq, entry_price, exit_seq, exit_price, side * contract * (exit_price - entry_price) AS net
FROM entries LEFT JOIN exits USING (symbol, minute)

SELECT symbol, (quote_no + 99) // 100 AS bar_no, min(time) AS start_time, max(time) AS end_time,
       arg_min(bid, quote_no) AS open, max(bid) AS high, min(bid) AS low, arg_max(bid, quote_no) AS close,
       count(*) AS quotes, avg(ask - bid) AS mean_spread
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time, seq) AS quote_no FROM primary_quotes)
GROUP BY ALL

SELECT seq, symbol, time, (bid + ask) / 2 AS mid,
       median(mid) OVER nearby AS local_median,
       mid / local_median - 1 AS deviation
FROM primary_quotes
WINDOW nearby AS (PARTITION BY symbol ORDER BY time, seq ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY abs(deviation) > 0.01

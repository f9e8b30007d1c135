WITH marked AS (
    SELECT *, [bid, ask] IS DISTINCT FROM lag([bid, ask]) OVER (PARTITION BY symbol ORDER BY time, seq) AS opens
    FROM primary_quotes
)
SELECT symbol, first(seq ORDER BY time, seq) AS first_seq, min(time) AS start_time, max(time) AS end_time,
       count(*) AS quotes, bid, ask
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY time, seq) AS run_no FROM marked)
GROUP BY symbol, run_no, bid, ask
HAVING count(*) >= 10

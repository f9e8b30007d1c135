WITH RECURSIVE linked AS (
    SELECT a.symbol, b.symbol AS other
    FROM bar_returns a JOIN bar_returns b ON a.minute = b.minute AND a.symbol != b.symbol
    GROUP BY ALL
    HAVING count(a.log_return + b.log_return) >= 30 AND abs(nullif(corr(a.log_return, b.log_return), 'NaN')) >= 0.7
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS reached FROM sound_bars
    UNION
    SELECT reachable.symbol, other FROM reachable JOIN linked ON linked.symbol = reached
)
SELECT symbol, min(reached) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM linked WHERE linked.symbol = reachable.symbol) AS links
FROM reachable
GROUP BY symbol

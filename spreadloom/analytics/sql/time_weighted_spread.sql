WITH standing AS (
    SELECT *, least(lead(time) OVER (PARTITION BY symbol ORDER BY time, seq), time + INTERVAL 60 SECOND) AS ends
    FROM primary_quotes
),
pieces AS (
    SELECT *, date_diff('millisecond', greatest(time, touched), least(ends, touched + INTERVAL 1 MINUTE)) AS stood_ms
    FROM (SELECT *, unnest([minute, minute + INTERVAL 1 MINUTE]) AS touched FROM standing)
)
SELECT symbol, touched AS minute, sum(stood_ms)::BIGINT AS covered_ms,
       contract * sum((ask - bid) * stood_ms) / sum(stood_ms) AS spread
FROM pieces JOIN instruments USING (symbol)
WHERE stood_ms > 0
GROUP BY symbol, touched, contract

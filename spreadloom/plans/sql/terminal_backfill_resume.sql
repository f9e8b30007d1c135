SELECT symbol, time_bucket(INTERVAL 30 DAY, instant, TIMESTAMP '2024-01-01') AS chunk_start, count(*) AS bars,
       min(time) AS first_time, max(time) AS last_time, sum(tick_volume)::BIGINT AS volume, max(spread) AS max_spread
FROM priced_terminal_bars
WHERE instant BETWEEN '2024-01-01' AND '2025-01-31'
GROUP BY ALL

WITH gaps AS (
    SELECT symbol, minute + INTERVAL 1 MINUTE AS gap_start,
           lead(minute) OVER (PARTITION BY symbol ORDER BY minute) - INTERVAL 1 MINUTE AS gap_end
    FROM (SELECT DISTINCT symbol, date_trunc('minute', time) AS minute FROM public_rows WHERE time IS NOT NULL)
    QUALIFY gap_start <= gap_end
)
SELECT gaps.symbol, gap_start, gap_end, date_diff('minute', gap_start, gap_end) + 1 AS missing_minutes,
       count(minute) AS tick_minutes
FROM gaps
LEFT JOIN (FROM tick_minutes WHERE feed = 'primary') ticks
  ON ticks.symbol = gaps.symbol AND minute BETWEEN gap_start AND gap_end
GROUP BY ALL

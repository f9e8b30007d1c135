WITH in_force AS (FROM primary_quotes QUALIFY seq = max(seq) OVER (PARTITION BY symbol, time)),
pairs AS (
    SELECT fallback.symbol, fallback.time, fallback.time - main.time <= INTERVAL 60 SECOND AS is_match,
           abs(fallback.bid - main.bid) AS bid_diff, fallback.ask - fallback.bid AS own, main.ask - main.bid AS other
    FROM (FROM feed_quotes WHERE feed = 'secondary') fallback
    ASOF LEFT JOIN in_force main ON main.symbol = fallback.symbol AND main.time <= fallback.time
)
SELECT symbol, time::DATE AS tick_date, count(*) AS quotes, count(*) FILTER (is_match) AS matched,
       avg(bid_diff) FILTER (is_match) AS mean_abs_bid_diff,
       avg(own) FILTER (is_match) AS secondary_spread, avg(other) FILTER (is_match) AS primary_spread
FROM pairs
GROUP BY ALL

WITH latest AS (
    SELECT *, list_position(['primary', 'secondary', 'terminal'], feed) AS preference
    FROM feed_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, feed ORDER BY time DESC, seq DESC) = 1
)
SELECT symbol, max(time) AS as_of, count(*)::INT AS live_feeds, max(bid) AS best_bid, min(ask) AS best_ask,
       first(feed ORDER BY bid DESC, preference) AS bid_feed, first(feed ORDER BY ask, preference) AS ask_feed
FROM (FROM latest QUALIFY time >= max(time) OVER (PARTITION BY symbol) - INTERVAL 60 SECOND)
GROUP BY symbol

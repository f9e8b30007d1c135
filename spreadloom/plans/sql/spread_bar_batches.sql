-- The stages of the two spread-bar jobs for the default range.
tick_minutes AS (
    SELECT feed, symbol, date_trunc('minute', time) AS minute, avg(bid) AS avg_bid, avg(ask) AS avg_ask,
           nullif(avg(ask) - avg(bid), 'NaN') AS spread_tick, count(*) AS tick_count,
           if(feed = 'primary', coalesce(sum(vol), 0), count(*)) AS tick_vol_sum
    FROM tick_rows
    WHERE time IS NOT NULL
    GROUP BY feed, symbol, minute
),
range_tick_minutes AS (
    SELECT * FROM tick_minutes
    WHERE minute BETWEEN '2024-01-01' AND if(feed = 'primary', '2025-01-31 23:59:00', '2025-01-31')::TIMESTAMP
),
tick_sources AS (
    SELECT symbol, if(bool_or(feed = 'primary'), 'primary', 'secondary') AS feed
    FROM range_tick_minutes
    WHERE feed != 'terminal'
    GROUP BY symbol
),
latest_public_bars AS (
    SELECT *, date_trunc('minute', time) AS minute
    FROM public_rows
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY time DESC, seq DESC) = 1
),
range_latest_bars AS (
    SELECT *, date_trunc('minute', time) AS minute
    FROM public_rows
    WHERE time BETWEEN '2024-01-01' AND '2025-01-31'
    QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY time DESC, seq DESC) = 1
),
explained_public_batch AS (
    SELECT symbol, strftime(time, '%Y.%m.%d %H:%M:%S') AS time, open, high, low, close,
           if(feed IS NULL, 0, coalesce(tick_volume, tick_count, 0)) AS tick_volume,
           nullif(contract * coalesce(spread_tick, high - low), 'NaN') AS spread,
           feed, spread_tick IS NULL AS is_proxy
    FROM range_latest_bars
    JOIN instruments USING (symbol)
    LEFT JOIN tick_sources USING (symbol)
    LEFT JOIN range_tick_minutes USING (symbol, feed, minute)
),
public_batch AS (SELECT * EXCLUDE (feed, is_proxy) FROM explained_public_batch),
priced_terminal_bars AS (
    SELECT seq, time AS instant, bar.symbol, strftime(time, '%Y.%m.%d %H:%M:%S') AS time,
           open, high, low, close, tick_volume, nullif(contract * coalesce(spread_tick, high - low), 'NaN') AS spread
    FROM terminal_bar_rows bar
    JOIN instruments USING (symbol)
    LEFT JOIN tick_minutes ticks
      ON feed = 'terminal' AND ticks.symbol = bar.symbol AND minute = date_trunc('minute', time)
),
terminal_batch AS (
    SELECT * EXCLUDE (seq, instant) FROM priced_terminal_bars WHERE instant BETWEEN '2024-01-01' AND '2025-01-31'
),
compacted_store AS (
    SELECT * FROM stored_rows
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, time
        ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
                 tick_volume DESC NULLS LAST, spread DESC NULLS LAST
    ) = 1
),
request_chunks AS (
    SELECT request_id, (start_us - epoch_us(start_at)) // step + 1 AS chunk_no, symbol,
           make_timestamp(start_us) AS chunk_start,
           make_timestamp(least(start_us + step, epoch_us(end_at))) AS chunk_end,
           start_us + step >= epoch_us(end_at) AS is_last
    FROM (
        SELECT *, unnest(range(epoch_us(start_at), epoch_us(end_at), step)) AS start_us
        FROM (SELECT *, coalesce(interval_days, 30) * 86400000000 AS step FROM backfill_requests)
        WHERE step > 0
    )
)

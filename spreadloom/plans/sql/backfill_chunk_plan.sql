WITH requests AS (
    SELECT request_id, symbol, epoch_us(start_at) AS start_us, epoch_us(end_at) AS end_us,
           coalesce(start_at > max(end_at) OVER earlier, true) AS opens
    FROM backfill_requests
    WHERE start_at < end_at
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY start_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
ranges AS (
    SELECT symbol, min(start_us) AS start_us, max(end_us) AS end_us, count(*) AS requests, 30 * 86400000000 AS step
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY start_us, request_id) AS range_no FROM requests)
    GROUP BY symbol, range_no
)
SELECT symbol, make_timestamp(chunk_us) AS chunk_start, make_timestamp(least(chunk_us + step, end_us)) AS chunk_end,
       make_timestamp(start_us) AS range_start, requests
FROM (SELECT *, unnest(range(start_us, end_us, step)) AS chunk_us FROM ranges)

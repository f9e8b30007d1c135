-- The feeds with a UTC time, which is null if it is not readable, and with NaN as null. NaN is found by
-- its text, because DuckDB drops an isnan() when the Parquet statistics, which omit NaN, show none.
public_rows AS (
    SELECT seq, symbol, epoch_ms(datetime) AS time,
           if(open::TEXT LIKE '%nan', NULL, open) AS open, if(high::TEXT LIKE '%nan', NULL, high) AS high,
           if(low::TEXT LIKE '%nan', NULL, low) AS low, if(close::TEXT LIKE '%nan', NULL, close) AS close,
           vol AS tick_volume
    FROM public_bars
),
terminal_bar_rows AS (
    SELECT seq, symbol, epoch_ms(1000 * time) AS time,
           if(open::TEXT LIKE '%nan', NULL, open) AS open, if(high::TEXT LIKE '%nan', NULL, high) AS high,
           if(low::TEXT LIKE '%nan', NULL, low) AS low, if(close::TEXT LIKE '%nan', NULL, close) AS close,
           tick_volume
    FROM terminal_bars
),
primary_rows AS (
    SELECT seq, symbol, epoch_ms(datetime) AS time,
           if(bid::TEXT LIKE '%nan', NULL, bid) AS bid, if(ask::TEXT LIKE '%nan', NULL, ask) AS ask,
           if(vol::TEXT LIKE '%nan', NULL, vol) AS vol
    FROM primary_ticks
),
secondary_rows AS (
    SELECT seq, symbol,
           try_cast(part.clock AS TIMESTAMP) - to_minutes(
               coalesce(60 * try_cast(part.sign || part.hh AS INT) + try_cast(part.sign || part.mm AS INT), 0)
           ) AS time,
           if(bid::TEXT LIKE '%nan', NULL, bid) AS bid, if(ask::TEXT LIKE '%nan', NULL, ask) AS ask
    FROM (
        SELECT *, regexp_extract(
            datetime,
            '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
            ['clock', 'sign', 'hh', 'mm']
        ) AS part
        FROM secondary_ticks
    )
),
terminal_tick_rows AS (
    SELECT seq, symbol, epoch_ms(1000 * time) AS time,
           if(bid::TEXT LIKE '%nan', NULL, bid) AS bid, if(ask::TEXT LIKE '%nan', NULL, ask) AS ask
    FROM terminal_ticks
),
tick_rows AS (
    SELECT 'primary' AS feed, * FROM primary_rows
    UNION ALL SELECT 'secondary', *, NULL FROM secondary_rows
    UNION ALL SELECT 'terminal', *, NULL FROM terminal_tick_rows
),
stored_rows AS (
    SELECT symbol, time,
           if(open::TEXT LIKE '%nan', NULL, open) AS open, if(high::TEXT LIKE '%nan', NULL, high) AS high,
           if(low::TEXT LIKE '%nan', NULL, low) AS low, if(close::TEXT LIKE '%nan', NULL, close) AS close,
           tick_volume, if(spread::TEXT LIKE '%nan', NULL, spread) AS spread
    FROM stored_bars
),

-- The cleaned series.
feed_quotes AS (
    SELECT DISTINCT *, date_trunc('minute', time) AS minute
    FROM tick_rows
    WHERE time IS NOT NULL AND 0 < bid AND bid <= ask AND isfinite(ask)
),
primary_quotes AS (SELECT * EXCLUDE (feed) FROM feed_quotes WHERE feed = 'primary'),
feed_bars AS (
    SELECT * EXCLUDE (seq, time)
    FROM (
        SELECT *, date_trunc('minute', time) AS minute
        FROM (SELECT 'public' AS feed, * FROM public_rows UNION ALL SELECT 'terminal', * FROM terminal_bar_rows)
        WHERE time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY feed, symbol, minute ORDER BY time DESC, seq DESC) = 1
    )
    WHERE low > 0 AND isfinite(high) AND open BETWEEN low AND high AND close BETWEEN low AND high
),
sound_bars AS (
    SELECT * EXCLUDE (feed), row_number() OVER (PARTITION BY symbol ORDER BY minute) AS bar_no
    FROM feed_bars
    WHERE feed = 'public'
),
bar_returns AS (
    SELECT bar.*, ln(bar.close / earlier.close) AS log_return
    FROM sound_bars bar
    LEFT JOIN sound_bars earlier ON earlier.symbol = bar.symbol AND earlier.minute = bar.minute - INTERVAL 1 MINUTE
),
usable_bars AS (
    SELECT *, date_trunc('minute', try_strptime(time, '%Y.%m.%d %H:%M:%S')) AS minute
    FROM stored_rows
    WHERE minute IS NOT NULL AND regexp_full_match(time, '\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d')
      AND open > 0 AND high > 0 AND low > 0 AND close > 0
      AND isfinite(greatest(open, high, low, close)) AND isfinite(spread)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, minute
        ORDER BY time DESC, open DESC, high DESC, low DESC, close DESC, tick_volume DESC NULLS LAST, spread DESC
    ) = 1
),

-- Downloads, and each line that has as many fields as its header. Both lists are reversed, so that
-- list_position finds the last column of a name.
download_files AS (
    SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines,
           [trim(if(feed IN ('bars', 'primary'), lower(name), name), ' ')
            FOR name IN list_reverse(string_split(lines[1], ','))] AS names
    FROM downloads
),
download_lines AS (
    SELECT *, [trim(field, ' ') FOR field IN list_reverse(string_split(line, ','))] AS fields,
           [if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(field AS DOUBLE)),
               try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers
    FROM (
        SELECT file_id, feed, symbol, file_month, names,
               unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM download_files
    )
    WHERE line_no > 1 AND len(string_split(line, ',')) = len(names)
)

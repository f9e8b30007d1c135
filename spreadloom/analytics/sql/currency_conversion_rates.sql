WITH RECURSIVE pairs AS (
    SELECT minute::DATE AS bar_date, symbol, arg_max(close, minute) AS close
    FROM sound_bars
    WHERE regexp_full_match(symbol, '[A-Z]{6}') AND symbol[1:3] != symbol[4:6]
    GROUP BY ALL
),
links AS (
    SELECT *, symbol[1:3] AS currency, symbol[4:6] AS other, true AS is_base FROM pairs
    UNION ALL
    SELECT *, symbol[4:6], symbol[1:3], false FROM pairs
),
-- The best walk of each length. A currency's shortest one continues its neighbour's shortest one.
walks AS (
    SELECT bar_date, 'QUL' AS currency, 0 AS hops, '' AS via_symbol, 1::DOUBLE AS rate, count(*) AS longest
    FROM pairs GROUP BY bar_date
    UNION ALL
    SELECT links.bar_date, links.currency, hops + 1, min(symbol),
           arg_min(if(is_base, rate * close, rate / close), symbol), longest
    FROM walks JOIN links ON links.bar_date = walks.bar_date AND other = walks.currency
    WHERE hops < longest
    GROUP BY links.bar_date, links.currency, hops, longest
)
SELECT * EXCLUDE (longest) FROM walks
WHERE currency != 'QUL'
QUALIFY hops = min(hops) OVER (PARTITION BY bar_date, currency)

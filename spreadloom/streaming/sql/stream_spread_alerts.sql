SELECT symbol, minute - to_minutes(back) AS period_start, count(*) AS quotes,
       avg(width) AS mean_bps, max(width) AS max_bps
FROM (SELECT *, 10000 * (ask - bid) / bid AS width, unnest(range(5)) AS back FROM primary_quotes)
GROUP BY ALL
HAVING count(*) >= 5 AND avg(width) > 5.000001

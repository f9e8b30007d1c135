SELECT symbol, strftime(time, '%Y-%m') AS tick_month, count(*) AS quotes,
       quantile_cont(cost, 0.5) AS p50, quantile_cont(cost, 0.95) AS p95, quantile_cont(cost, 0.99) AS p99
FROM (SELECT *, contract * (ask - bid) AS cost FROM primary_quotes JOIN instruments USING (symbol))
GROUP BY ALL

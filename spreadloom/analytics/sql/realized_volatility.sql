SELECT symbol, minute::DATE AS bar_date, count(*) AS bars, count(log_return) AS return_count,
       sqrt(sum(log_return ** 2)) AS realized_vol, sqrt(sum(ln(high / low) ** 2) / (4 * ln(2))) AS range_vol
FROM bar_returns
GROUP BY ALL

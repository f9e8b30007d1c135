SELECT vendor.symbol, shift::INT AS offset_hours, count(*) AS matched_minutes,
       avg(abs(terminal.close - vendor.close) / vendor.close) AS mean_error
FROM (SELECT *, unnest(range(-12, 15)) AS shift FROM sound_bars) vendor
JOIN feed_bars terminal
  ON feed = 'terminal' AND terminal.symbol = vendor.symbol AND terminal.minute = vendor.minute + to_hours(shift)
GROUP BY vendor.symbol, shift
HAVING count(*) >= 5
QUALIFY row_number() OVER (PARTITION BY vendor.symbol ORDER BY mean_error, abs(shift), shift) = 1

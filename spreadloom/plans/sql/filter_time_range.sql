SELECT * FROM stored_bars
WHERE regexp_full_match(time, '\d{4}\.\d\d\.\d\d \d\d:\d\d:\d\d')
  AND try_strptime(time, '%Y.%m.%d %H:%M:%S') BETWEEN '2024-01-01' AND '2025-01-31'

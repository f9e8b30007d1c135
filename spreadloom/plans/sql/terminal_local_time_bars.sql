-- Berlin has summer time from 01:00 UTC on the last Sunday of March to the same on the last Sunday of October.
WITH zoned AS (
    SELECT *, make_date(year(instant), 3, 31) AS march, make_date(year(instant), 10, 31) AS october,
           instant - INTERVAL 1 HOUR AS shifted,
           if(shifted >= march - dayofweek(march)::INT
              AND shifted < october - dayofweek(october)::INT, 120, 60) AS ahead
    FROM priced_terminal_bars
    WHERE instant BETWEEN '2024-01-01' AND '2025-01-31'
)
SELECT symbol, strftime(instant + to_minutes(ahead), '%Y.%m.%d %H:%M:%S') AS time,
       open, high, low, close, tick_volume, spread, ahead AS utc_offset_minutes
FROM zoned

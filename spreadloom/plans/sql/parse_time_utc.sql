SELECT seq, datetime AS landed_time, time
FROM secondary_ticks JOIN (SELECT DISTINCT seq, time FROM secondary_rows) USING (seq)

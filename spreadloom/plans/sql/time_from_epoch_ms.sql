SELECT seq, datetime AS landed_time, epoch_ms(datetime) AS time FROM primary_ticks

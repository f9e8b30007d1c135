SELECT seq, time AS landed_time, epoch_ms(1000 * time) AS time FROM terminal_ticks

SELECT * FROM terminal_batch

SELECT * FROM stored_bars UNION ALL SELECT * FROM public_batch

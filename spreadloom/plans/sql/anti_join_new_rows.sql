SELECT * FROM public_batch ANTI JOIN stored_bars USING (symbol, time)

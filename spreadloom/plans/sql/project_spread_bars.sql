SELECT * FROM public_batch

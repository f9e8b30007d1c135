SELECT *, 'replaced' AS action FROM public_batch SEMI JOIN compacted_store USING (symbol, time)
UNION ALL
SELECT *, 'inserted' FROM public_batch ANTI JOIN compacted_store USING (symbol, time)
UNION ALL
SELECT *, 'kept' FROM compacted_store ANTI JOIN public_batch USING (symbol, time)

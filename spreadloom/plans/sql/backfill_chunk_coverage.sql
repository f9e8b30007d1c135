SELECT request_id, chunk_no, chunk.symbol, chunk_start, chunk_end,
       count(*) FILTER (is_bar) AS bars, if(bars = 0, 0, count(*) FILTER (NOT is_bar)) AS ticks, bars = 0 AS skipped
FROM request_chunks chunk
LEFT JOIN (
    SELECT symbol, time, true AS is_bar FROM terminal_bar_rows
    UNION ALL
    SELECT symbol, time, false FROM terminal_tick_rows
) held ON held.symbol = chunk.symbol AND time >= chunk_start AND time < chunk_end + to_microseconds(is_last::INT)
GROUP BY request_id, chunk_no, chunk.symbol, chunk_start, chunk_end

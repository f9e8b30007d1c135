SELECT request_id, symbol, chunk_no, chunk_start, chunk_end FROM request_chunks

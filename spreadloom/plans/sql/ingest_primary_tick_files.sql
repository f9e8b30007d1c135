SELECT file_id, line_no, symbol, epoch_ms(fields[list_position(names, 'datetime')]::BIGINT) AS time,
       numbers[list_position(names, 'bid')] AS bid, numbers[list_position(names, 'ask')] AS ask,
       numbers[list_position(names, 'vol')] AS vol
FROM download_lines
WHERE feed = 'primary' AND file_month BETWEEN '2024-01' AND '2025-01' AND list_has_all(names, ['bid', 'ask'])
  AND regexp_full_match(fields[list_position(names, 'datetime')], '\d{1,14}')

SELECT file_id, line_no, symbol, epoch_ms(fields[list_position(names, 'datetime')]::BIGINT) AS time,
       numbers[list_position(names, 'open')] AS open, numbers[list_position(names, 'high')] AS high,
       numbers[list_position(names, 'low')] AS low, numbers[list_position(names, 'close')] AS close,
       CASE WHEN fields[list_position(names, 'vol')] != ''
            THEN coalesce(try_cast(trunc(numbers[list_position(names, 'vol')]) AS BIGINT), 0) END AS tick_volume
FROM download_lines
WHERE feed = 'bars' AND file_month BETWEEN '2024-01' AND '2025-01'
  AND list_has_all(names, ['open', 'high', 'low', 'close'])
  AND regexp_full_match(fields[list_position(names, 'datetime')], '\d{1,14}')

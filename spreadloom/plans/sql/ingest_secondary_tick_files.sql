SELECT file_id, line_no, symbol,
       try_cast(part.clock AS TIMESTAMP) - to_minutes(
           coalesce(60 * try_cast(part.sign || part.hh AS INT) + try_cast(part.sign || part.mm AS INT), 0)
       ) AS time,
       numbers[list_position(names, 'bid')] AS bid, numbers[list_position(names, 'ask')] AS ask
FROM (
    SELECT *, regexp_extract(
        fields[coalesce(list_position(names, 'datetime'), len(names))],
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?$',
        ['clock', 'sign', 'hh', 'mm']
    ) AS part
    FROM download_lines
)
WHERE feed = 'secondary' AND list_has_all(names, ['bid', 'ask']) AND time IS NOT NULL

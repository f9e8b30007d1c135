WITH files AS (
    SELECT *,
           CASE WHEN coalesce(csv_text, '') = '' THEN 'failed'
                WHEN NOT list_has_all(names, CASE feed WHEN 'bars' THEN ['datetime', 'open', 'high', 'low', 'close']
                                                       WHEN 'primary' THEN ['datetime', 'bid', 'ask']
                                                       ELSE ['bid', 'ask'] END) THEN 'wrong_columns'
                WHEN len([line FOR line IN lines[2:] IF trim(line, ' ') != '']) = 0 THEN 'no_data'
                ELSE 'usable' END AS state
    FROM download_files
)
SELECT feed, symbol, file_month,
       count(*) FILTER (state = 'failed') AS failed, count(*) FILTER (state = 'wrong_columns') AS wrong_columns,
       count(*) FILTER (state = 'no_data') AS no_data, count(*) FILTER (state = 'usable') AS usable,
       last(file_id ORDER BY fetched_at, file_id) FILTER (state = 'usable') AS latest_usable_file,
       usable = 0 AS refetch
FROM files
GROUP BY feed, symbol, file_month

SELECT feed, symbol, time::DATE AS tick_date, count(*) AS row_count, count(*) - count(DISTINCT seq) AS repeats,
       count(DISTINCT seq) FILTER (grade = 'missing_side') AS missing_side,
       count(DISTINCT seq) FILTER (grade = 'non_positive') AS non_positive,
       count(DISTINCT seq) FILTER (grade = 'crossed') AS crossed,
       count(DISTINCT seq) FILTER (grade = 'locked') AS locked,
       count(DISTINCT seq) FILTER (grade = 'good') AS good
FROM (
    SELECT *, CASE WHEN (isfinite(bid) AND isfinite(ask)) IS NOT TRUE THEN 'missing_side'
                   WHEN bid <= 0 OR ask <= 0 THEN 'non_positive'
                   WHEN ask < bid THEN 'crossed'
                   WHEN ask = bid THEN 'locked'
                   ELSE 'good' END AS grade
    FROM tick_rows
)
GROUP BY ALL

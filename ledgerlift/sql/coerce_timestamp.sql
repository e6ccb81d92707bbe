-- Each distinct log line's time, as date-time and as the date's midnight.
SELECT line_no, TRY_CAST(substr(min(line), 1, 19) AS TIMESTAMP) AS ts,
       CAST(TRY_CAST(substr(min(line), 1, 10) AS DATE) AS TIMESTAMP) AS date10
FROM sync_log GROUP BY line_no

, w AS (SELECT date_trunc('minute', event_time) AS window_start FROM en GROUP BY 1)
SELECT CAST(window_start AS DATE) AS date, count(*) AS total_windows FROM w GROUP BY 1 ORDER BY 1

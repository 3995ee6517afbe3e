SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       'en' AS lang, count(*) AS count
FROM en GROUP BY 1, 2

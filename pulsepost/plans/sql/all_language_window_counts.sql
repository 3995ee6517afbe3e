SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       coalesce(lang, 'unknown') AS lang, count(*) AS count
FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3

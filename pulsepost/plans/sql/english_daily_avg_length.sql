SELECT date_trunc('day', event_time) AS window_start,
       date_trunc('day', event_time) + INTERVAL 1 DAY AS window_end,
       coalesce(username, 'unknown') AS username, avg(length(content)) AS avg_len
FROM en GROUP BY 1, 2, 3

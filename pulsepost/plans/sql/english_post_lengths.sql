SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       coalesce(username, 'unknown') AS username,
       avg(length(content)) AS avg_len, count(*) AS n_posts, count(content) AS n_len
FROM en GROUP BY 1, 2, 3

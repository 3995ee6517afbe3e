, w AS (SELECT date_trunc('minute', event_time) AS window_start,
               date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
               coalesce(username, 'unknown') AS username, avg(length(content)) AS avg_len
        FROM en GROUP BY 1, 2, 3)
SELECT * FROM w ORDER BY avg_len DESC NULLS LAST, window_start, username COLLATE "binary" LIMIT 10

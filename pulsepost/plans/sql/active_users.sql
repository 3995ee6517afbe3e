, w AS (SELECT coalesce(username, 'unknown') AS username FROM en
        GROUP BY date_trunc('minute', event_time), coalesce(username, 'unknown'))
SELECT username, count(*) AS toot_count FROM w GROUP BY 1 HAVING count(*) > 3 ORDER BY 2 DESC

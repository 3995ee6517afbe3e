, w AS (SELECT coalesce(username, 'unknown') AS username, count(*) AS n_posts FROM en
        GROUP BY date_trunc('minute', event_time), coalesce(username, 'unknown'))
SELECT username, count(*) AS toot_count, sum(n_posts)::BIGINT AS post_count
FROM w GROUP BY 1 HAVING count(*) > 3 ORDER BY 2 DESC

SELECT coalesce(username, 'unknown') AS username, count(*) AS approx_posts
FROM en GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10

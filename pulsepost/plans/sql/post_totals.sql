, good AS (
    SELECT CAST(t.event_time AS DATE) AS date, coalesce(t.lang, 'unknown') AS lang, coalesce(t.username, 'unknown') AS username
    FROM timed t JOIN obj o USING ("partition", "offset") WHERE o.j IS NOT NULL
)
SELECT 'day' AS level, date, NULL AS lang, count(*) AS n_posts, count(DISTINCT username) AS n_users FROM good GROUP BY date
UNION ALL
SELECT 'language', NULL, lang, count(*), count(DISTINCT username) FROM good GROUP BY lang
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT username) FROM good

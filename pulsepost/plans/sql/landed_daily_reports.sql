, minutes AS (
    SELECT DISTINCT date_trunc('minute', event_time) AS minute, coalesce(username, 'unknown') AS username FROM en
), daily AS (
    SELECT CAST(minute AS DATE) AS date, count(DISTINCT minute) AS total FROM minutes GROUP BY 1
), users AS (
    SELECT username, count(*) AS total FROM minutes GROUP BY 1 HAVING count(*) > 3
)
SELECT 'daily_by_language' AS report, date, 'en' AS name, total FROM daily
UNION ALL
SELECT 'active_users', NULL, username, total FROM users

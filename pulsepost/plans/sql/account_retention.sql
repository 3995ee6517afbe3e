, active AS (
    SELECT DISTINCT username, CAST(event_time AS DATE) AS day FROM timed WHERE username IS NOT NULL AND event_time IS NOT NULL
), starts AS (
    SELECT username, min(day) AS first_day FROM active GROUP BY ALL
), counted AS (
    SELECT first_day, CAST(day - first_day AS INT) AS days_after, count(*) AS n_users FROM active JOIN starts USING (username) GROUP BY ALL
)
SELECT c.first_day, c.days_after, c.n_users, c.n_users / z.n_users AS share
FROM counted c JOIN counted z ON z.first_day = c.first_day AND z.days_after = 0

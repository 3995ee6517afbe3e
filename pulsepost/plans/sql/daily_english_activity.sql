, w AS (SELECT date_trunc('minute', event_time) AS window_start, count(*) AS c FROM en GROUP BY 1)
SELECT CAST(window_start AS DATE) AS date, 'en' AS lang, count(*) AS total_toots, sum(c)::BIGINT AS post_count
FROM w GROUP BY 1 ORDER BY 1

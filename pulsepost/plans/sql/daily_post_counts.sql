, w AS (SELECT date_trunc('minute', event_time) AS window_start, coalesce(lang, 'unknown') AS lang, count(*) AS c
        FROM timed WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT CAST(window_start AS DATE) AS date, lang, count(*) AS total_toots, sum(c)::BIGINT AS post_count
FROM w GROUP BY 1, 2 ORDER BY 1, 2

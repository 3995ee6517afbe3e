, w AS (SELECT avg(length(content)) AS avg_len FROM en
        GROUP BY date_trunc('minute', event_time), coalesce(username, 'unknown'))
SELECT avg(avg_len) AS moyenne_globale, count(*) AS nombre_total_mesures FROM w

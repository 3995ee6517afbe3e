, w AS (SELECT date_trunc('minute', event_time) AS ws FROM en GROUP BY 1)
, l AS (SELECT date_trunc('minute', event_time) AS ws, coalesce(username, 'unknown') AS u FROM en GROUP BY 1, 2)
, au AS (SELECT u FROM l GROUP BY u HAVING count(*) > 3)
, s AS (SELECT * FROM hashed WHERE u_sample < 0.0625)
SELECT 'counts' AS stage, (SELECT count(*) FROM w) AS n_rows
UNION ALL SELECT 'lengths', (SELECT count(*) FROM l)
UNION ALL SELECT 'active_users', (SELECT count(*) FROM au)
UNION ALL SELECT 'corpus_raw', (SELECT count(*) FROM sentiment_corpus)
UNION ALL SELECT 'corpus_clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'sample', (SELECT count(*) FROM s)
UNION ALL SELECT 'train', (SELECT count(*) FROM s WHERE u_split < 0.8)
UNION ALL SELECT 'test', (SELECT count(*) FROM s WHERE u_split >= 0.8)

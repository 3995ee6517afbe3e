, x AS (SELECT 1)
SELECT ids, label, text_clean, CASE WHEN u_split < 0.8 THEN 'train' ELSE 'test' END AS side FROM hashed

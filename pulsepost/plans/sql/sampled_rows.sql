, x AS (SELECT 1)
SELECT ids, label, text_clean FROM hashed WHERE u_sample < 0.0625

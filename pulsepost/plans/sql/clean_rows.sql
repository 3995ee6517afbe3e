, x AS (SELECT 1)
SELECT ids, label, text_clean FROM clean

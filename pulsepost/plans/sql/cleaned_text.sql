, x AS (SELECT 1)
SELECT ids, text, text_clean FROM labelled

, x AS (SELECT 1)
SELECT ids, target, label FROM labelled

, x AS (SELECT 1)
SELECT label, count(*) AS count FROM labelled GROUP BY 1 ORDER BY 1

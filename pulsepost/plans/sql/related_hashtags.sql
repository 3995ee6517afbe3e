, tagged AS (
    SELECT "partition", "offset",
           list_distinct(list_transform(CAST(json_extract(j, '$.hashtags') AS VARCHAR[]), lambda h: lower(h))) AS tags
    FROM obj
), uses AS (
    SELECT "partition", "offset", hashtag FROM (SELECT "partition", "offset", unnest(tags) AS hashtag FROM tagged) WHERE hashtag <> ''
), each AS (
    SELECT hashtag, count(*) AS n FROM uses GROUP BY ALL
), both_used AS (
    SELECT a.hashtag, b.hashtag AS related, count(*) AS n_both
    FROM uses a JOIN uses b USING ("partition", "offset") WHERE a.hashtag <> b.hashtag GROUP BY ALL
)
SELECT p.hashtag, p.related, p.n_both, p.n_both / a.n AS share,
       p.n_both * (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM uses)) / (a.n * b.n) AS lift
FROM both_used p JOIN each a ON a.hashtag = p.hashtag JOIN each b ON b.hashtag = p.related

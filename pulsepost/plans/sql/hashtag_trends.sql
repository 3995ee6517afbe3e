, used AS (
    SELECT t."partition", t."offset", CAST(t.event_time AS DATE) AS date, coalesce(t.username, 'unknown') AS username,
           list_distinct(list_transform(CAST(json_extract(o.j, '$.hashtags') AS VARCHAR[]), lambda h: lower(h))) AS tags
    FROM timed t JOIN obj o USING ("partition", "offset")
    WHERE t.event_time IS NOT NULL
), uses AS (
    SELECT date, username, unnest(tags) AS hashtag FROM used
), daily AS (
    SELECT date, hashtag, count(*) AS n_posts, count(DISTINCT username) AS n_users FROM uses WHERE hashtag <> '' GROUP BY ALL
)
SELECT d.date, d.hashtag, d.n_posts, d.n_users,
       row_number() OVER (PARTITION BY d.date ORDER BY d.n_posts DESC, d.hashtag) AS day_rank,
       d.n_posts - coalesce(b.n_posts, 0) AS change
FROM daily d LEFT JOIN daily b ON b.hashtag = d.hashtag AND b.date = d.date - 1

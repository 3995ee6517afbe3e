-- The newest edit of each status, or else its newest version, unless it was deleted.
WITH s AS (
    SELECT event_seq, event_type = 'status.update' AS edited, status_json AS t FROM status_feed WHERE event_type IN ('update', 'status.update')
), o AS (
    SELECT event_seq, edited, CASE WHEN json_valid(t) AND json_type(t::JSON) = 'OBJECT' THEN t::JSON END AS j FROM s
), f AS (
    SELECT event_seq, edited, j, j ->> '$.created_at' AS c FROM o
), p AS (
    SELECT *,
        CASE WHEN regexp_matches(c, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
        THEN (try_cast(
            regexp_extract(c, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
            regexp_extract(c, '[ T](\d{2}:\d{2}:\d{2})', 1) || '.' ||
            rpad(regexp_extract(c, '\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), 6, '0') ||
            CASE WHEN regexp_extract(c, '(Z|[+-]\d{2}:\d{2})$', 1) IN ('', 'Z') THEN '+00:00'
                 ELSE regexp_extract(c, '([+-]\d{2}:\d{2})$', 1) END
            AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
        END AS ts
    FROM f
), versions AS (
SELECT event_seq, edited, j ->> '$.id' AS status_id,
       j ->> '$.account.username' AS username,
       j ->> '$.content' AS content,
       CASE WHEN j IS NULL THEN NULL
            WHEN json_exists(j, '$.language') THEN j ->> '$.language'
            ELSE 'unknown' END AS lang,
       CASE WHEN ts IS NULL THEN NULL
            ELSE strftime(ts, '%Y-%m-%d %H:%M:%S')
                 || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
                 || '+00:00' END AS created_at,
       CASE WHEN j IS NULL OR json_type(j, '$.tags') IS NULL OR json_type(j, '$.tags') = 'NULL' THEN NULL
            ELSE list_transform(CAST(json_extract(j, '$.tags') AS JSON[]), lambda x: x ->> '$.name') END AS hashtags
FROM p WHERE j ->> '$.id' IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY edited DESC, event_seq DESC) AS place FROM versions
)
SELECT status_id, event_seq, edited, username, content, lang, created_at, hashtags
FROM ranked
WHERE place = 1 AND status_id NOT IN (SELECT status_json FROM status_feed WHERE event_type = 'delete' AND status_json IS NOT NULL)

-- Shared prefix: distinct topic records decoded as strict JSON objects, with
-- the event time parsed from created_at (no zone means UTC).
WITH rec AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM toot_messages
), txt AS (
    SELECT "partition", "offset", value, decode(value) AS v FROM rec
), obj AS (
    SELECT "partition", "offset", value, v,
           CASE WHEN json_valid(v) AND json_type(v::JSON) = 'OBJECT' THEN v::JSON END AS j
    FROM txt
), posts AS (
    SELECT "partition", "offset",
           j ->> '$.username' AS username,
           j ->> '$.content' AS content,
           j ->> '$.lang' AS lang,
           j ->> '$.created_at' AS created_at
    FROM obj
), timed AS (
    SELECT *,
        CASE WHEN regexp_matches(created_at, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
        THEN (try_cast(
            regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
            regexp_extract(created_at, '[ T](\d{2}:\d{2}:\d{2})', 1) || '.' ||
            rpad(regexp_extract(created_at, '\d{2}:\d{2}:\d{2}\.(\d{1,6})', 1), 6, '0') ||
            CASE WHEN regexp_extract(created_at, '(Z|[+-]\d{2}:\d{2})$', 1) IN ('', 'Z') THEN '+00:00'
                 ELSE regexp_extract(created_at, '([+-]\d{2}:\d{2})$', 1) END
            AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
        END AS event_time
    FROM posts
), en AS (
    SELECT * FROM timed WHERE lang = 'en' AND event_time IS NOT NULL
)

SELECT "partition", "offset", username, content, lang, created_at, event_time,
       CAST(event_time AS DATE) AS event_date
FROM timed

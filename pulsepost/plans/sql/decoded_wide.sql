SELECT "partition", "offset",
       j ->> '$.id' AS id, j ->> '$.timestamp' AS "timestamp",
       j ->> '$.username' AS username, j ->> '$.content' AS content,
       CAST(json_extract(j, '$.hashtags') AS VARCHAR[]) AS hashtags,
       j ->> '$.favourites' AS favourites, j ->> '$.reblogs' AS reblogs
FROM obj

SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'null'
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN NOT json_valid(v) THEN 'not_json'
            ELSE 'not_object' END AS reason,
       value
FROM obj WHERE j IS NULL

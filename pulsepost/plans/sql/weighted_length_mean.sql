SELECT avg(length(content)) AS weighted_mean, count(content) AS n_len FROM en WHERE content IS NOT NULL

SELECT count(DISTINCT CAST(event_time AS DATE)) AS n_days FROM en

SELECT "partition", "offset", created_at, event_time FROM timed

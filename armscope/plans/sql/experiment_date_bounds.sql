SELECT experiment_id,
       CASE WHEN start_ts <= end_ts THEN DATE '1970-01-01' + CAST((start_ts + 86399) // 86400 AS INTEGER) END AS first_day,
       CASE WHEN start_ts <= end_ts THEN DATE '1970-01-01' + CAST(end_ts // 86400 AS INTEGER) END AS last_day,
       start_ts <= end_ts AS ordered
FROM experiments

WITH b AS (
  SELECT experiment_id,
         DATE '1970-01-01' + CAST((start_ts + 86399) // 86400 AS INTEGER) AS first_day,
         DATE '1970-01-01' + CAST(end_ts // 86400 AS INTEGER) AS last_day
  FROM experiments WHERE start_ts <= end_ts
)
SELECT experiment_id, CAST(m AS DATE) AS month
FROM b, unnest(generate_series(date_trunc('month', first_day), date_trunc('month', last_day), INTERVAL 1 MONTH)) AS g(m)
WHERE first_day <= last_day

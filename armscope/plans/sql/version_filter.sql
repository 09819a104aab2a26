WITH e AS (
  SELECT experiment_id AS eid, versions,
         DATE '1970-01-01' + CAST((start_ts + 86399) // 86400 AS INTEGER) AS first_day,
         DATE '1970-01-01' + CAST(end_ts // 86400 AS INTEGER) AS last_day
  FROM experiments WHERE experiment_id = 'exp-011-topsite-tiles'
)
SELECT s.session_id, s.date, s.experiment_id, s.addon_version, s.unload_reason
FROM sessions s CROSS JOIN e
WHERE e.versions IS NULL OR list_contains(e.versions, s.addon_version)

WITH e AS (
  SELECT experiment_id AS eid, versions,
         DATE '1970-01-01' + CAST((start_ts + 86399) // 86400 AS INTEGER) AS first_day,
         DATE '1970-01-01' + CAST(end_ts // 86400 AS INTEGER) AS last_day
  FROM experiments
  WHERE start_ts <= end_ts AND (versions IS NULL OR len(versions) > 0)
    AND experiment_id IS NOT NULL AND experiment_id NOT IN ('', 'n/a')
),
es AS (
  SELECT e.eid AS experiment_id,
         CASE WHEN t.experiment_id = e.eid THEN 'exp' ELSE 'control' END AS arm,
         CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) AS day, t.session_id, t.addon_version, t.unload_reason
  FROM sessions t CROSS JOIN e
  WHERE t.session_id IS NOT NULL AND t.session_id <> 'n/a'
    AND (e.versions IS NULL OR list_contains(e.versions, t.addon_version))
    AND regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) BETWEEN e.first_day AND e.last_day
    AND (t.experiment_id = e.eid OR t.experiment_id IS NULL OR t.experiment_id = 'n/a')
)
SELECT e.eid AS experiment_id, a.arm, CAST(count(DISTINCT es.session_id) AS BIGINT) AS sessions
FROM e CROSS JOIN (SELECT unnest(['exp', 'control']) AS arm) a
LEFT JOIN es ON es.experiment_id = e.eid AND es.arm = a.arm
GROUP BY 1, 2

WITH e AS (
  SELECT experiment_id AS eid, versions,
         DATE '1970-01-01' + CAST((start_ts + 86399) // 86400 AS INTEGER) AS first_day,
         DATE '1970-01-01' + CAST(end_ts // 86400 AS INTEGER) AS last_day
  FROM experiments WHERE experiment_id = 'exp-011-topsite-tiles'
),
ei AS (
  SELECT e.eid AS experiment_id,
         CASE WHEN t.experiment_id = e.eid THEN 'exp' ELSE 'control' END AS arm,
         CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) AS day, t.session_id, t.event
  FROM interactions t CROSS JOIN e
  WHERE t.session_id IS NOT NULL AND t.session_id <> 'n/a'
    AND (e.versions IS NULL OR list_contains(e.versions, t.addon_version))
    AND regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) BETWEEN e.first_day AND e.last_day
    AND (t.experiment_id = e.eid OR t.experiment_id IS NULL OR t.experiment_id = 'n/a')
    AND t.event IN ('CLICK', 'BLOCK', 'DELETE', 'SEARCH', 'BOOKMARK_ADD')
)
SELECT event, arm, day, count(DISTINCT session_id) AS sessions FROM ei GROUP BY 1, 2, 3

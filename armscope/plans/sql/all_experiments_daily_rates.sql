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
),
li AS (
  SELECT e.eid AS experiment_id, i.session_id, count(*) AS interaction_rows
  FROM interactions i CROSS JOIN e
  WHERE i.session_id IS NOT NULL AND i.session_id <> 'n/a'
    AND regexp_full_match(i.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND date_trunc('month', CAST(try_strptime(i.date, '%Y-%m-%d') AS DATE)) BETWEEN date_trunc('month', e.first_day) AND date_trunc('month', e.last_day)
  GROUP BY 1, 2
),
act AS (
  SELECT n.experiment_id, n.arm, n.day, n.session_id, n.session_rows,
         CAST(coalesce(li.interaction_rows, 0) AS BIGINT) AS interaction_rows
  FROM (SELECT experiment_id, arm, day, session_id, count(*) AS session_rows
        FROM es WHERE unload_reason = 'navigation' GROUP BY 1, 2, 3, 4) n
  LEFT JOIN li ON li.experiment_id = n.experiment_id AND li.session_id = n.session_id
),
den AS (
  SELECT experiment_id, arm, day, count(DISTINCT session_id) AS sessions FROM es GROUP BY 1, 2, 3
),
evn AS (
  SELECT experiment_id, event AS metric, arm, day, count(DISTINCT session_id) AS numerator FROM ei GROUP BY 1, 2, 3, 4
),
navn AS (
  SELECT experiment_id, 'navigation_only' AS metric, arm, day, count(*) AS numerator
  FROM act WHERE session_rows = 1 AND interaction_rows <= 1 GROUP BY 1, 2, 3, 4
),
rates AS (
  SELECT n.experiment_id, n.metric, n.arm, n.day, CAST(n.numerator AS BIGINT) AS numerator,
         CAST(d.sessions AS BIGINT) AS sessions, 100.0::DOUBLE * n.numerator / d.sessions AS ratio
  FROM (SELECT * FROM evn UNION ALL SELECT * FROM navn) n
  JOIN den d ON d.experiment_id = n.experiment_id AND d.arm = n.arm AND d.day = n.day
)
SELECT experiment_id, metric, arm, day, numerator, sessions, ratio FROM rates

WITH e AS (
  SELECT experiment_id AS eid, versions,
         DATE '1970-01-01' + CAST((start_ts + 86399) // 86400 AS INTEGER) AS first_day,
         DATE '1970-01-01' + CAST(end_ts // 86400 AS INTEGER) AS last_day
  FROM experiments WHERE experiment_id = 'exp-011-topsite-tiles'
),
sp AS (
  SELECT path, line_no, line, string_split(line, '|') AS f, CASE WHEN regexp_full_match(path, '(.*/)?session_stats/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+') THEN 'sessions'
            WHEN regexp_full_match(path, '(.*/)?interaction_events/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+') THEN 'interactions' END AS kind,
         CAST(regexp_extract(path, '/([0-9]{4})/([0-9]{2})/[0-9]{2}/[^/]+$', 1) || '-' ||
              regexp_extract(path, '/([0-9]{4})/([0-9]{2})/[0-9]{2}/[^/]+$', 2) || '-01' AS DATE) AS month
  FROM log_lines
)
SELECT sp.path, sp.line_no, sp.line FROM sp CROSS JOIN e
WHERE sp.kind IS NOT NULL AND sp.month BETWEEN date_trunc('month', e.first_day) AND date_trunc('month', e.last_day)

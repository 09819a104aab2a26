WITH sp AS (
  SELECT path, line_no, line, string_split(line, '|') AS f, CASE WHEN regexp_full_match(path, '(.*/)?session_stats/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+') THEN 'sessions'
            WHEN regexp_full_match(path, '(.*/)?interaction_events/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+') THEN 'interactions' END AS kind,
         CAST(regexp_extract(path, '/([0-9]{4})/([0-9]{2})/[0-9]{2}/[^/]+$', 1) || '-' ||
              regexp_extract(path, '/([0-9]{4})/([0-9]{2})/[0-9]{2}/[^/]+$', 2) || '-01' AS DATE) AS month
  FROM log_lines
)
SELECT path, line_no, f[5] AS event, f[7] AS date, f[14] AS addon_version,
       f[16] AS session_id, f[17] AS experiment_id
FROM sp WHERE kind = 'interactions' AND len(f) = 22

WITH obs AS (
  SELECT * FROM rate_observations WHERE arm IN ('control', 'exp') AND ratio IS NOT NULL
)
SELECT analysis_id, metric, arm, count(*) AS n, avg(ratio) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ratio) END AS sd, min(ratio) AS min, max(ratio) AS max
FROM obs GROUP BY 1, 2, 3

WITH obs AS (
  SELECT * FROM rate_observations WHERE arm IN ('control', 'exp') AND ratio IS NOT NULL
),
m AS (
  SELECT analysis_id, metric,
         count(ratio) FILTER (WHERE arm = 'control') AS nc, count(ratio) FILTER (WHERE arm = 'exp') AS ne,
         avg(ratio) FILTER (WHERE arm = 'control') AS mc, avg(ratio) FILTER (WHERE arm = 'exp') AS me,
         var_samp(ratio) FILTER (WHERE arm = 'control') AS vc, var_samp(ratio) FILTER (WHERE arm = 'exp') AS ve
  FROM obs GROUP BY 1, 2
), p AS (
  SELECT *, CASE WHEN nc >= 2 AND ne >= 2 THEN sqrt(((nc - 1) * vc + (ne - 1) * ve) / (nc + ne - 2)) END AS pooled_sd
  FROM m
)
SELECT analysis_id, metric,
       CASE WHEN pooled_sd > 0 THEN abs(mc - me) / pooled_sd END AS effect_size FROM p

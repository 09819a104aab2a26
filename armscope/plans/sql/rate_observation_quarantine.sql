SELECT analysis_id, experiment_id, metric, arm, day, ratio
FROM rate_observations
WHERE arm IS NULL OR arm NOT IN ('control', 'exp') OR ratio IS NULL

SELECT session_id, date, experiment_id,
       CASE WHEN experiment_id = 'exp-011-topsite-tiles' THEN 'exp' ELSE 'control' END AS arm
FROM sessions
WHERE experiment_id = 'exp-011-topsite-tiles' OR experiment_id IS NULL OR experiment_id = 'n/a'

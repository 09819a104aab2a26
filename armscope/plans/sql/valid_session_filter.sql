SELECT session_id, date, experiment_id, addon_version, unload_reason
FROM sessions WHERE session_id IS NOT NULL AND session_id <> 'n/a'

SELECT session_id, date, experiment_id, addon_version, unload_reason FROM sessions WHERE unload_reason = 'navigation'

SELECT session_id, date, experiment_id, addon_version, event FROM interactions WHERE event IN ('CLICK', 'BLOCK', 'DELETE', 'SEARCH', 'BOOKMARK_ADD')

SELECT *, client_id || ':' || analyst_id AS progress_key FROM stored_progress

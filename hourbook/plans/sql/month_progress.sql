SELECT client_id, analyst_id, client_id || ':' || analyst_id AS progress_key, hours
FROM month_pairs

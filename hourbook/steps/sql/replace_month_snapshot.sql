SELECT * FROM stored_progress WHERE month_key <> '202605'
UNION ALL
SELECT '202605', client_id, analyst_id, hours FROM month_pairs

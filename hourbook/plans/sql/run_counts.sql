SELECT 'monthly' AS job, 'clients_received' AS metric, count(*) AS value FROM summary
UNION ALL
SELECT 'monthly', 'clients_matched', count(DISTINCT pos)
FROM summary JOIN first_by_name USING (match_name)
UNION ALL
SELECT 'monthly', 'clients_added', count(*) FROM monthly_registry ANTI JOIN registry USING (pos)
UNION ALL
SELECT 'weekly', 'clients_loaded', count(DISTINCT name) FROM client_registry
UNION ALL
SELECT 'weekly', 'progress_pairs', count(*) FROM month_pairs
UNION ALL
SELECT 'weekly', 'unknown_clients', count(DISTINCT client) FROM this_month WHERE client_id IS NULL
UNION ALL
SELECT 'weekly', 'unknown_analysts', count(DISTINCT (client, staff_code))
FROM this_month WHERE client_id IS NOT NULL AND analyst_id IS NULL
UNION ALL
SELECT 'weekly', 'clients_added', count(*) FROM weekly_additions

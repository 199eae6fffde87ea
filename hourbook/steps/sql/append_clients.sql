SELECT * FROM client_registry
UNION ALL BY NAME
SELECT pos, client_id, name, 0 AS avg_hours, auto_added, added_date
FROM monthly_registry ANTI JOIN client_registry USING (pos)

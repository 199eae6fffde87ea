SELECT * FROM client_registry
UNION ALL BY NAME
SELECT * FROM weekly_additions

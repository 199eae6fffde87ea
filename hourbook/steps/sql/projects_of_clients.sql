SELECT client, * EXCLUDE (client) FROM projects WHERE client IN (SELECT name FROM weekly_additions)

SELECT name AS client, client_type, contract_hours FROM weekly_additions

SELECT name AS client, pos, client_id FROM monthly_registry ANTI JOIN client_registry USING (pos)

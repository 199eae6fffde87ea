SELECT client, m.pos AS monthly_pos, m.client_id AS monthly_id,
    w.pos AS weekly_pos, w.client_id AS weekly_id
FROM (SELECT DISTINCT client, trim(client, (FROM white_space)) AS match_name FROM named)
JOIN first_by_name m USING (match_name)
LEFT JOIN last_by_name w USING (client)
WHERE m.pos IS DISTINCT FROM w.pos

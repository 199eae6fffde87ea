SELECT pos, client_id, name,
    if(pos IN (SELECT pos FROM first_by_name), 'inactive', 'shadowed') AS reason, last_logged
FROM registry
LEFT JOIN (
    SELECT trim(client, (FROM white_space)) AS match_name, max(day) AS last_logged
    FROM dated JOIN named USING (project_id) WHERE day < '2026-05-11' GROUP BY 1
) USING (match_name)
WHERE (avg_hours > 0 OR monthly_hours > 0)
    AND pos NOT IN (SELECT pos FROM first_by_name JOIN summary USING (match_name))

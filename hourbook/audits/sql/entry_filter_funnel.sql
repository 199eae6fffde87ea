WITH staged AS (
    SELECT h,
        CASE
            WHEN date_key IS NULL OR date_key NOT BETWEEN 20260201 AND 20260430 THEN 1
            WHEN scenario IS DISTINCT FROM 'Registro Horas' THEN 2
            WHEN p.project_id IS NULL THEN 3
            WHEN s.staff_id IS NULL THEN 4
            WHEN staff_code IS NULL OR staff_code NOT IN (SELECT staff_code FROM team_codes) THEN 5
            WHEN p.project_id NOT IN (SELECT project_id FROM admitted) THEN 6
            WHEN client IS NULL THEN 7
            WHEN p.project_id NOT IN (SELECT project_id FROM passing) THEN 8
            ELSE 9
        END AS step
    FROM entries LEFT JOIN projects p USING (project_id) LEFT JOIN staff s USING (staff_id)
)
SELECT step, stage, count(h) AS entries, coalesce(sum(h), 0)::DOUBLE AS hours
FROM (
    VALUES (1, 'period'), (2, 'scenario'), (3, 'no_project'), (4, 'no_staff'), (5, 'team'),
        (6, 'status'), (7, 'no_client'), (8, 'client_rule'), (9, 'counted')
) AS stages(step, stage)
LEFT JOIN staged USING (step)
GROUP BY ALL

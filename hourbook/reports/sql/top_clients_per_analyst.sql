SELECT analyst_id,
    row_number() OVER (PARTITION BY analyst_id ORDER BY used DESC, client)::INT AS place,
    client, used::DOUBLE AS hours, used::DOUBLE / sum(used) OVER (PARTITION BY analyst_id) AS share
FROM (
    SELECT analyst_id, client, sum(h) AS used
    FROM recent
    JOIN named USING (project_id)
    JOIN staff USING (staff_id)
    JOIN analyst_map USING (staff_code)
    GROUP BY ALL
)
WHERE used > 0
QUALIFY place <= 3

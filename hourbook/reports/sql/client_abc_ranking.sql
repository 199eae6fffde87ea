WITH ranked AS (
    SELECT client, used, row_number() OVER by_size AS place, sum(used) OVER by_size AS reached,
        sum(used) OVER () AS whole
    FROM (SELECT client, sum(h) AS used FROM recent JOIN named USING (project_id) GROUP BY ALL)
    WHERE used > 0
    WINDOW by_size AS (ORDER BY used DESC, client)
)
SELECT client, used::DOUBLE AS hours, place, used::DOUBLE / whole AS share,
    reached::DOUBLE / whole AS cumulative_share,
    CASE
        WHEN 100 * (reached - used) < 80 * whole THEN 'A'
        WHEN 100 * (reached - used) < 95 * whole THEN 'B'
        ELSE 'C'
    END AS tier
FROM ranked

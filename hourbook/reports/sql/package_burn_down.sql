WITH days AS (
    SELECT project_id, date_key, contract_hours, sum(h) AS today,
        sum(sum(h)) OVER (PARTITION BY project_id ORDER BY date_key) AS used
    FROM dated JOIN typed_projects USING (project_id)
    WHERE inferred_type = 'package' AND contract_hours > 0
    GROUP BY project_id, date_key, contract_hours
)
SELECT project_id, date_key, today::DOUBLE AS day_hours, used::DOUBLE AS used_hours,
    (contract_hours - used)::DOUBLE AS remaining_hours,
    date_key IS NOT DISTINCT FROM
        min(date_key) FILTER (used >= contract_hours) OVER (PARTITION BY project_id) AS ran_out
FROM days

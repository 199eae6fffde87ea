WITH packages AS (
    SELECT project_id, client, contract_hours - coalesce(sum(h), 0) AS remaining,
        coalesce(sum(h) FILTER (day >= '2026-02-01'), 0) AS burned,
        DATE '2026-05-11' - greatest(min(day), DATE '2026-02-01') AS days
    FROM typed_projects LEFT JOIN (SELECT * FROM dated WHERE day < '2026-05-11') USING (project_id)
    WHERE inferred_type = 'package' AND contract_hours > 0 AND status = 'En Ejecución'
    GROUP BY project_id, client, contract_hours
)
SELECT project_id, client, remaining::DOUBLE AS remaining_hours,
    burned::DOUBLE / days AS daily_hours,
    CASE WHEN burned > 0 THEN (remaining * 100)::BIGINT * days // (burned * 100)::BIGINT END
        AS days_left,
    CASE WHEN days_left <= DATE '9999-12-31' - DATE '2026-05-11'
        THEN DATE '2026-05-11' + days_left::INT END AS runs_out_on
FROM packages
WHERE remaining > 0

WITH weekly AS (
    SELECT run_id, started_at, strftime(started_at, '%Y%m') AS month_key,
        lag(run_id) OVER (PARTITION BY month_key ORDER BY started_at, run_id) AS previous_id
    FROM job_runs WHERE job = 'weekly'
),
seen AS (
    SELECT run_id, previous_id, client, month_key, sum(h) AS used
    FROM dated JOIN named USING (project_id) JOIN weekly USING (month_key)
    WHERE recorded_at IS NULL OR recorded_at <= started_at
    GROUP BY ALL
)
SELECT s.run_id, s.client, s.month_key, s.used::DOUBLE AS hours,
    (s.used - coalesce(p.used, 0))::DOUBLE AS added_hours
FROM seen s LEFT JOIN seen p ON p.run_id = s.previous_id AND p.client = s.client

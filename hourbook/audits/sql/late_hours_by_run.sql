WITH periods AS (
    SELECT run_id, job, started_at, date_trunc('month', started_at) AS first_day,
        strftime(if(job = 'monthly', first_day - INTERVAL 3 MONTH, first_day), '%Y%m%d')::INT
            AS period_start,
        strftime(last_day(if(job = 'monthly', first_day::DATE - 1, first_day)), '%Y%m%d')::INT
            AS period_end
    FROM job_runs WHERE job IN ('monthly', 'weekly')
),
covered AS (
    SELECT *, coalesce(recorded_at > started_at, false) AS late
    FROM periods LEFT JOIN logged ON date_key BETWEEN period_start AND period_end
)
SELECT run_id, job, period_start, period_end,
    coalesce(sum(h) FILTER (NOT late), 0)::DOUBLE AS seen_hours,
    coalesce(sum(h) FILTER (late), 0)::DOUBLE AS late_hours,
    count(*) FILTER (late) AS late_entries,
    count(DISTINCT staff_id) FILTER (late) AS late_staff,
    coalesce(max(recorded_at::DATE - started_at::DATE) FILTER (late), 0)::INT AS days_to_complete
FROM covered
GROUP BY ALL

WITH run_months AS (
    SELECT DISTINCT date_trunc('month', started_at) AS first_day FROM job_runs WHERE job = 'monthly'
),
totals AS (
    SELECT strftime(first_day, '%Y%m') AS run_month, client, sum(h)::DOUBLE AS total_hours,
        nullif(max(contract_hours), 0)::DOUBLE AS contract_hours,
        coalesce(max(kind), '') AS kind, coalesce(max(modality), '') AS modality
    FROM counted JOIN run_months
        ON date_key BETWEEN strftime(first_day - INTERVAL 3 MONTH, '%Y%m%d')::INT
            AND strftime(first_day - INTERVAL 1 DAY, '%Y%m%d')::INT
    GROUP BY ALL
)
SELECT run_month, client, total_hours, contract_hours, inferred_type,
    printf('%.1f', total_hours / 3)::DOUBLE AS average
FROM totals JOIN label_types USING (kind, modality)

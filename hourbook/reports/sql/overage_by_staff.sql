WITH split AS (
    SELECT project_id, month_key, staff_id, h,
        sum(h) OVER (PARTITION BY project_id, month_key ORDER BY date_key, entry_id) AS used,
        least(used, contract_hours) - least(used - h, contract_hours) AS covered
    FROM (SELECT DISTINCT * FROM dated WHERE h > 0) JOIN typed_projects USING (project_id)
    WHERE inferred_type = 'monthly' AND contract_hours > 0
)
SELECT project_id, month_key, staff_id, sum(covered)::DOUBLE AS covered_hours,
    sum(h - covered)::DOUBLE AS overage_hours
FROM split
GROUP BY ALL

SELECT project_id, month_key, threshold, client, contract_hours::DOUBLE AS contract_hours
FROM (
    SELECT project_id, month_key, client, contract_hours, sum(h) AS used
    FROM (SELECT DISTINCT * FROM dated WHERE h > 0) JOIN typed_projects USING (project_id)
    WHERE inferred_type = 'monthly' AND contract_hours > 0
    GROUP BY ALL
) AS months
JOIN (VALUES (80), (100)) AS thresholds(threshold)
    ON used * 100 >= months.contract_hours * threshold

SELECT analyst_id, month_key, sum(h)::DOUBLE AS hours,
    sum(if(inferred_type = 'monthly', h, 0))::DOUBLE AS monthly_hours,
    sum(if(inferred_type = 'package', h, 0))::DOUBLE AS package_hours,
    sum(if(inferred_type = 'other', h, 0))::DOUBLE AS other_hours,
    count(DISTINCT client) AS client_count, count(DISTINCT day) AS active_days
FROM dated
JOIN typed_projects USING (project_id)
JOIN staff USING (staff_id)
JOIN analyst_map USING (staff_code)
GROUP BY ALL

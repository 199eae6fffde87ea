SELECT relation, missing_key, count(*) AS row_count
FROM (
    SELECT 'entry_project' AS relation, project_id::VARCHAR AS missing_key
    FROM time_entries ANTI JOIN projects USING (project_id)
    UNION ALL
    SELECT 'entry_staff', staff_id::VARCHAR FROM time_entries ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT 'team_staff', staff_code FROM team_codes ANTI JOIN staff USING (staff_code)
    UNION ALL
    SELECT 'team_analyst', staff_code FROM team_codes ANTI JOIN analyst_map USING (staff_code)
    UNION ALL
    SELECT 'rule_client', client FROM client_rules ANTI JOIN projects USING (client)
    UNION ALL
    SELECT 'progress_client', client_id
    FROM stored_progress ANTI JOIN client_registry USING (client_id)
    UNION ALL
    SELECT 'progress_analyst', analyst_id
    FROM stored_progress ANTI JOIN analyst_map USING (analyst_id)
)
GROUP BY ALL

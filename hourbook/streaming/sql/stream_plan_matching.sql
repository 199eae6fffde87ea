SELECT DISTINCT p.entry_id AS plan_entry_id, l.entry_id AS log_entry_id,
    p.hours::DOUBLE AS planned_hours, l.hours::DOUBLE AS logged_hours
FROM time_entries p JOIN logged l USING (staff_id, project_id, date_key)
WHERE p.scenario = 'Plan'
    AND l.recorded_at BETWEEN p.recorded_at AND p.recorded_at + INTERVAL 1440 HOUR

SELECT project_id, e.* EXCLUDE (project_id), client, status
FROM time_entries e JOIN projects USING (project_id)

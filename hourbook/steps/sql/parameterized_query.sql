SELECT entry_id, date_key, hours, client, status, staff_code
FROM logged JOIN projects USING (project_id) JOIN staff USING (staff_id)
WHERE date_key BETWEEN 20260201 AND 20260531

SELECT staff_id, e.* EXCLUDE (staff_id), staff_code
FROM time_entries e JOIN staff USING (staff_id)

SELECT * FROM last_by_name

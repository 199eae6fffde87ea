SELECT match_name, pos, client_id, name FROM first_by_name

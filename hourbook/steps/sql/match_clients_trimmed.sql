SELECT match_name, client, pos FROM summary LEFT JOIN first_by_name USING (match_name)

SELECT * FROM staff WHERE staff_code IN (SELECT staff_code FROM team_codes)

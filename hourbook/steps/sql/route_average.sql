SELECT pos, avg_hours, monthly_hours
FROM monthly_registry
WHERE pos IN (SELECT pos FROM summary JOIN first_by_name USING (match_name))

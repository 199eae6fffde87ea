SELECT client, sum(hours)::DOUBLE AS total_hours
FROM recent JOIN admitted USING (project_id)
GROUP BY client

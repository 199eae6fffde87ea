SELECT client, sum(hours)::DOUBLE AS total_hours
FROM counted
WHERE date_key BETWEEN 20260201 AND 20260430
GROUP BY client

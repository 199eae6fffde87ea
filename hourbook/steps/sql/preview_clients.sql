SELECT client, total_hours::DOUBLE AS total_hours, contract_hours::DOUBLE AS contract_hours
FROM summary
ORDER BY client
LIMIT 3

SELECT client, sum(hours)::DOUBLE AS total_hours, max(contract_hours)::DOUBLE AS contract_hours,
    max(kind) AS kind, max(modality) AS modality
FROM counted
WHERE date_key BETWEEN 20260201 AND 20260430
GROUP BY client

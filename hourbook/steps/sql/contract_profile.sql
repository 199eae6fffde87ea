SELECT client, count(*) AS project_count, max(contract_hours)::DOUBLE AS contract_hours,
    max(kind) AS kind, max(modality) AS modality
FROM admitted
WHERE client IN (SELECT name FROM weekly_additions)
GROUP BY client

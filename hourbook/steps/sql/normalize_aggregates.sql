SELECT client, total_hours::DOUBLE AS total_hours, contract_hours::DOUBLE AS contract_hours,
    kind, modality
FROM summary

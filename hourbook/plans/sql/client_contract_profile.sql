SELECT client, project_count, contract_hours::DOUBLE AS contract_hours, kind, modality,
    inferred_type
FROM profile

SELECT project_id, trim(coalesce(client, ''), (FROM white_space)) AS client,
    trim(lower(coalesce(kind, '')), (FROM white_space)) AS kind,
    trim(lower(coalesce(modality, '')), (FROM white_space)) AS modality
FROM projects

SELECT client, kind, modality, inferred_type FROM summary

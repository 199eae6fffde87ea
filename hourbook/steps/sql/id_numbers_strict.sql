SELECT pos, client_id, strict_number AS id_number FROM registry

SELECT pos, client_id, lenient_number AS id_number FROM registry

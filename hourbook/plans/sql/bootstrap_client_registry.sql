SELECT row_number() OVER (ORDER BY client) - 1 AS pos,
    'c' || row_number() OVER (ORDER BY client) AS client_id,
    client AS name, inferred_type AS client_type, 0::DOUBLE AS avg_hours,
    contract_hours::DOUBLE AS contract_hours, true AS auto_added, DATE '2026-05-11' AS added_date
FROM profile

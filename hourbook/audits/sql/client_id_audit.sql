SELECT pos, client_id, strict_number, lenient_number,
    count(client_id) OVER (PARTITION BY client_id) AS id_rows,
    'c' || (last_strict + 1) AS next_monthly_id, 'c' || (last_lenient + 1) AS next_weekly_id
FROM registry, registry_end

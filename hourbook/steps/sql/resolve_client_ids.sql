SELECT client, staff_code, sum(h)::DOUBLE AS hours, client_id, pos IS NOT NULL AS registered
FROM this_month
GROUP BY ALL

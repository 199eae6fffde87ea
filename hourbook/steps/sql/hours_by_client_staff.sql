SELECT client, staff_code, sum(h)::DOUBLE AS hours FROM this_month GROUP BY ALL

SELECT staff_code, client, sum(h)::DOUBLE AS hours, analyst_id FROM this_month GROUP BY ALL

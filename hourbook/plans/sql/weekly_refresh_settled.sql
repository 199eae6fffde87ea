SELECT client_id, analyst_id, hours, false AS recovered FROM month_pairs
UNION ALL
SELECT added.client_id, analyst_id, sum(h)::DOUBLE, true
FROM this_month JOIN weekly_additions added ON added.name = client
WHERE analyst_id IS NOT NULL
GROUP BY added.client_id, analyst_id

SELECT month_key, client_id, analyst_id, sum(h)::DOUBLE AS hours, count(*) AS entries
FROM resolved
WHERE day IS NOT NULL AND client_id IS NOT NULL AND analyst_id IS NOT NULL
GROUP BY ALL

SELECT month_key, scenario, count(*) AS entries, sum(h)::DOUBLE AS hours,
    min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM (SELECT DISTINCT * FROM entries)
GROUP BY ALL

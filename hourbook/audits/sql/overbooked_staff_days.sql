SELECT staff_id, day AS work_date, sum(h)::DOUBLE AS hours, count(*) AS entries,
    count(DISTINCT project_id) AS project_count,
    first(entry_id ORDER BY h DESC, entry_id) AS largest_entry_id,
    if(sum(h) > 24, 'impossible', 'long') AS severity
FROM dated
WHERE staff_id IS NOT NULL
GROUP BY staff_id, day
HAVING sum(h) > 12

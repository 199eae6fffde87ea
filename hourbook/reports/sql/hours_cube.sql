SELECT grouping(month_key, status, kind)::INT AS level, month_key, status, kind,
    sum(h)::DOUBLE AS hours, count(*) AS entries, count(DISTINCT client) AS client_count,
    count(DISTINCT staff_id) AS staff_count
FROM dated
JOIN (SELECT * REPLACE (trim(lower(kind), (FROM white_space)) AS kind) FROM projects)
    USING (project_id)
GROUP BY CUBE (month_key, status, kind)
HAVING count(*) > 0

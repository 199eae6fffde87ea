SELECT
    CASE
        WHEN day IS NULL THEN 'bad_date'
        WHEN staff_id IS NULL OR staff_id NOT IN (SELECT staff_id FROM staff) THEN 'no_staff'
        WHEN project_id IS NULL OR project_id NOT IN (SELECT project_id FROM projects)
            THEN 'no_project'
        WHEN hours IS NULL OR hours < -24 OR hours > 24 THEN 'bad_hours'
        ELSE 'accepted'
    END AS verdict,
    month_key, count(*) AS entries, sum(h)::DOUBLE AS hours, max(entry_id) AS last_entry_id
FROM (SELECT DISTINCT ON (entry_id) * FROM entries)
GROUP BY ALL

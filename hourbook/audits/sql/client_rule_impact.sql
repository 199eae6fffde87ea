WITH judged AS (
    SELECT client, project_id IN (SELECT project_id FROM passing) AS kept,
        (SELECT sum(h) FROM recent WHERE recent.project_id = admitted.project_id) AS hours
    FROM admitted
)
SELECT client, rule_count,
    count(*) FILTER (kept) AS projects_kept, count(*) FILTER (NOT kept) AS projects_dropped,
    coalesce(sum(hours) FILTER (kept), 0)::DOUBLE AS hours_kept,
    coalesce(sum(hours) FILTER (NOT kept), 0)::DOUBLE AS hours_dropped
FROM (SELECT client, count(*) AS rule_count FROM (SELECT DISTINCT * FROM client_rules) GROUP BY ALL)
LEFT JOIN judged USING (client)
GROUP BY ALL

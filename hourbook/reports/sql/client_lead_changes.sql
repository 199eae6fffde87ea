WITH leads AS (
    SELECT client, month_key, first(staff_id ORDER BY used DESC, staff_id) AS lead_staff_id,
        max(used)::DOUBLE / sum(used) AS lead_share, count(*) AS staff_count
    FROM (
        SELECT client, month_key, staff_id, sum(h) AS used
        FROM dated JOIN named USING (project_id) WHERE staff_id IS NOT NULL GROUP BY ALL
    )
    WHERE used > 0
    GROUP BY ALL
)
SELECT *, lag(lead_staff_id) OVER (PARTITION BY client ORDER BY month_key) AS previous_lead_id,
    coalesce(previous_lead_id <> lead_staff_id, false) AS handover
FROM leads

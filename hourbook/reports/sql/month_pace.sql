SELECT client, past::DOUBLE / 3 AS usual_hours, present::DOUBLE AS month_hours,
    (present * 21)::DOUBLE / 6 AS projected_hours,
    CASE
        WHEN past <= 0 THEN 'no_history'
        WHEN present * 21 * 3 * 10 > past * 6 * 12 THEN 'ahead'
        WHEN present * 21 * 3 * 10 < past * 6 * 8 THEN 'behind'
        ELSE 'on_track'
    END AS pace
FROM (
    SELECT client, sum(if(day < '2026-05-01', h, 0)) AS past,
        sum(if(day < '2026-05-01', 0, h)) AS present
    FROM dated JOIN named USING (project_id)
    WHERE day BETWEEN '2026-02-01' AND '2026-05-10'
    GROUP BY client
)

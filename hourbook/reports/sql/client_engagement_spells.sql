WITH days AS (
    SELECT client, date_key, sum(h) AS used,
        day - lag(day) OVER (PARTITION BY client ORDER BY day) AS pause
    FROM dated JOIN named USING (project_id)
    GROUP BY client, date_key, day
),
spells AS (
    SELECT *,
        sum(if(pause <= 30, 0, 1)) OVER (PARTITION BY client ORDER BY date_key)::INT AS spell
    FROM days
)
SELECT client, spell, min(date_key) AS first_key, max(date_key) AS last_key,
    count(*) AS active_days, sum(used)::DOUBLE AS hours,
    first(pause ORDER BY date_key)::INT AS pause_days
FROM spells
GROUP BY ALL

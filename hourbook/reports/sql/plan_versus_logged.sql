SELECT client, month_key, planned::DOUBLE AS planned_hours, worked::DOUBLE AS logged_hours,
    (worked - planned)::DOUBLE AS gap_hours,
    CASE WHEN planned > 0 THEN worked::DOUBLE / planned END AS attainment, coverage
FROM (
    SELECT client, month_key, sum(if(scenario = 'Plan', h, 0)) AS planned,
        sum(if(scenario = 'Plan', 0, h)) AS worked,
        CASE
            WHEN count(DISTINCT scenario) = 2 THEN 'both'
            WHEN min(scenario) = 'Plan' THEN 'plan_only'
            ELSE 'logged_only'
        END AS coverage
    FROM entries JOIN named USING (project_id)
    WHERE scenario IN ('Plan', 'Registro Horas') AND day IS NOT NULL
    GROUP BY client, month_key
)

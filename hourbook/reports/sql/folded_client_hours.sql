WITH folded AS (
    SELECT client AS spelling, h,
        trim(regexp_replace(
            lower(strip_accents(COLUMNS(['client', 'scenario', 'status']))), spaces, ' ', 'g'
        )) AS "folded_\0"
    FROM entries JOIN projects USING (project_id), white_space_run AS run(spaces)
    WHERE date_key BETWEEN 20260201 AND 20260430 AND client IS NOT NULL
)
SELECT folded_client AS folded_name, sum(used)::DOUBLE AS total_hours, count(*) AS spellings,
    first(spelling ORDER BY used DESC, spelling) AS main_spelling
FROM (
    SELECT folded_client, spelling, sum(h) AS used FROM folded
    WHERE folded_scenario = 'registro horas' AND folded_status IN ('en ejecucion', 'cerrado')
    GROUP BY ALL
)
GROUP BY ALL

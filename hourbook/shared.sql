WITH
-- Views that the statements in the sql folders share. The run date is 2026-05-11.
white_space AS (
    SELECT string_agg(chr(code::INT), '')
    FROM unnest(
        range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
        || [8232, 8233, 8239, 8287, 12288]
    ) AS codes(code)
),
white_space_run AS (SELECT '[' || (FROM white_space) || ']+'),

-- Entries with their day and month, which are null unless the key is a real date.
entries AS (
    SELECT *, strftime(day, '%Y%m') AS month_key, coalesce(hours, 0) AS h
    FROM (
        SELECT *,
            CASE WHEN date_key BETWEEN 10000101 AND 99991231
                THEN try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE END AS day
        FROM time_entries
    )
),
logged AS (SELECT * FROM entries WHERE scenario = 'Registro Horas'),
dated AS (SELECT * FROM logged WHERE day IS NOT NULL),
recent AS (SELECT * FROM logged WHERE date_key BETWEEN 20260201 AND 20260430),
named AS (SELECT project_id, client FROM projects WHERE client IS NOT NULL),
client_months AS (
    SELECT client, date_trunc('month', day)::DATE AS month, sum(h) AS used
    FROM dated JOIN named USING (project_id)
    WHERE day BETWEEN '2025-01-01' AND '2026-04-30'
    GROUP BY ALL
),
admitted AS (SELECT * FROM projects WHERE status IN ('En Ejecución', 'Cerrado')),
passing AS (
    SELECT * FROM projects p
    WHERE client IS NOT NULL AND (
        client NOT IN (SELECT client FROM client_rules)
        OR EXISTS (
            SELECT 1 FROM client_rules r
            WHERE r.client = p.client
                AND (name_contains IS NULL OR contains(p.project_name, name_contains))
                AND (required_status IS NULL OR p.status = required_status)
        )
    )
),
counted AS (
    SELECT * FROM logged JOIN passing USING (project_id) JOIN staff USING (staff_id)
    WHERE status IN ('En Ejecución', 'Cerrado')
        AND staff_code IN (SELECT staff_code FROM team_codes)
),

-- The client type for every combination of labels, with '' standing for null.
label_types AS (
    SELECT kind, modality,
        CASE
            WHEN trim(lower(kind), (FROM white_space)) = 'mantencion' THEN 'monthly'
            WHEN trim(lower(kind), (FROM white_space)) = 'proyecto'
                AND contains(lower(modality), 'paquete') THEN 'package'
            ELSE 'other'
        END AS inferred_type
    FROM (SELECT DISTINCT coalesce(kind, '') AS kind FROM projects),
        (SELECT DISTINCT coalesce(modality, '') AS modality FROM projects)
),
typed_projects AS (
    SELECT p.*, inferred_type
    FROM projects p
    JOIN label_types t ON t.kind = coalesce(p.kind, '') AND t.modality = coalesce(p.modality, '')
),
summary AS (
    SELECT *,
        printf('%.1f', total_hours::DOUBLE / 3)::DOUBLE AS average,
        trim(client, (FROM white_space)) AS match_name
    FROM (
        SELECT client, sum(h) AS total_hours, nullif(max(contract_hours), 0) AS contract_hours,
            coalesce(max(kind), '') AS kind, coalesce(max(modality), '') AS modality
        FROM counted WHERE date_key BETWEEN 20260201 AND 20260430 GROUP BY client
    ) JOIN label_types USING (kind, modality)
),
profile AS (
    SELECT * FROM (
        SELECT client, count(*) AS project_count, nullif(max(contract_hours), 0) AS contract_hours,
            coalesce(max(kind), '') AS kind, coalesce(max(modality), '') AS modality
        FROM admitted WHERE client IS NOT NULL GROUP BY client
    ) JOIN label_types USING (kind, modality)
),

registry AS (
    SELECT *,
        trim(coalesce(name, ''), (FROM white_space)) AS match_name,
        trim(regexp_replace(lower(strip_accents(name)), (FROM white_space_run), ' ', 'g'))
            AS folded_name,
        CASE WHEN client_id LIKE 'c%' THEN try_cast(
            regexp_extract(trim(client_id[2:], (FROM white_space)), '^[+-]?[0-9]+$') AS BIGINT
        ) END AS strict_number,
        CASE WHEN client_id LIKE 'c%' THEN try_cast(
            regexp_replace(client_id, '[^0-9]', '', 'g') AS BIGINT
        ) END AS lenient_number
    FROM client_registry
),
registry_end AS (
    SELECT coalesce(max(pos), -1) AS last_pos,
        greatest(max(strict_number), 0)::HUGEINT AS last_strict,
        greatest(max(lenient_number), 0)::HUGEINT AS last_lenient
    FROM registry
),
first_by_name AS (
    SELECT * FROM registry QUALIFY row_number() OVER (PARTITION BY match_name ORDER BY pos) = 1
),
last_by_name AS (
    SELECT name AS client, pos, client_id FROM client_registry WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY pos DESC) = 1
),
resolved AS (
    SELECT c.*, pos, nullif(client_id, '') AS client_id, nullif(analyst_id, '') AS analyst_id
    FROM counted c LEFT JOIN last_by_name USING (client) LEFT JOIN analyst_map USING (staff_code)
),
this_month AS (SELECT * FROM resolved WHERE date_key BETWEEN 20260501 AND 20260531),
month_pairs AS (
    SELECT client_id, analyst_id, sum(h)::DOUBLE AS hours, count(*) AS entries
    FROM this_month WHERE client_id IS NOT NULL AND analyst_id IS NOT NULL GROUP BY ALL
),
weekly_additions AS (
    SELECT last_pos + row_number() OVER (ORDER BY client) AS pos,
        'c' || (last_lenient + row_number() OVER (ORDER BY client)) AS client_id,
        client AS name, inferred_type AS client_type, 0::DOUBLE AS avg_hours,
        contract_hours::DOUBLE AS contract_hours, true AS auto_added,
        DATE '2026-05-11' AS added_date
    FROM profile, registry_end
    WHERE client IN (SELECT client FROM this_month WHERE pos IS NULL)
),
monthly_writes AS (
    SELECT match_name, min(client) AS client,
        first(inferred_type ORDER BY client) AS first_type,
        last(inferred_type ORDER BY client) AS last_type,
        last(average ORDER BY client) FILTER (inferred_type = 'monthly') AS new_monthly,
        last(average ORDER BY client) FILTER (inferred_type <> 'monthly') AS new_average,
        last(contract_hours::DOUBLE ORDER BY client) FILTER (contract_hours IS NOT NULL)
            AS new_contract
    FROM summary GROUP BY match_name
),
monthly_registry AS (
    SELECT pos, client_id, name,
        CASE
            WHEN client IS NOT NULL AND auto_added THEN last_type
            WHEN client IS NOT NULL AND coalesce(client_type, '') = '' THEN first_type
            ELSE client_type
        END AS client_type,
        coalesce(new_average, avg_hours) AS avg_hours,
        coalesce(new_monthly, monthly_hours) AS monthly_hours,
        coalesce(new_contract, contract_hours) AS contract_hours, auto_added, added_date, extra
    FROM client_registry
    LEFT JOIN (SELECT w.*, pos FROM monthly_writes w JOIN first_by_name USING (match_name))
        USING (pos)
    UNION ALL
    SELECT last_pos + row_number() OVER (ORDER BY client),
        'c' || (last_strict + row_number() OVER (ORDER BY client)),
        client, last_type, coalesce(new_average, 0), new_monthly, new_contract, true,
        DATE '2026-05-11', NULL
    FROM monthly_writes, registry_end
    WHERE match_name NOT IN (SELECT match_name FROM registry)
)

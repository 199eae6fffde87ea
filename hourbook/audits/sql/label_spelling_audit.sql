WITH spellings AS (
    SELECT field, label, count(*) AS row_count,
        trim(regexp_replace(lower(strip_accents(label)), (FROM white_space_run), ' ', 'g'))
            AS folded
    FROM (
        SELECT 'scenario' AS field, scenario AS label FROM time_entries
        UNION ALL SELECT 'status', status FROM projects
        UNION ALL SELECT 'kind', kind FROM projects
    )
    GROUP BY field, label
),
known(known_field, known_label) AS (
    VALUES ('scenario', 'Registro Horas'), ('status', 'En Ejecución'), ('status', 'Cerrado'),
        ('status', 'Planificado'), ('status', 'Detenido'), ('status', 'Anteproyecto'),
        ('kind', 'mantencion'), ('kind', 'proyecto')
)
SELECT field, label, row_count, known_label,
    CASE
        WHEN label = known_label THEN 'exact'
        WHEN known_label IS NOT NULL THEN 'variant'
        WHEN coalesce(folded, '') = '' THEN 'blank'
        ELSE 'other'
    END AS verdict
FROM spellings LEFT JOIN known ON field = known_field AND folded = lower(strip_accents(known_label))

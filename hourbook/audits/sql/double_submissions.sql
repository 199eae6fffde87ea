SELECT entry_id, lag(entry_id) OVER same_work AS previous_entry_id, staff_id, project_id, date_key,
    hours::DOUBLE AS hours,
    (epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER same_work)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT * FROM time_entries WHERE scenario = 'Registro Horas')
WHERE COLUMNS(*) IS NOT NULL
WINDOW same_work AS (
    PARTITION BY staff_id, project_id, date_key, hours ORDER BY recorded_at, entry_id
)
QUALIFY gap_seconds <= 300

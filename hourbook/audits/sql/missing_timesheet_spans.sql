WITH logged_days AS (
    SELECT DISTINCT staff_id, day FROM dated
    WHERE staff_id IS NOT NULL AND day BETWEEN '2025-01-01' AND '2026-05-10'
),
working AS (
    SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY day) AS number
    FROM (
        SELECT staff_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM logged_days GROUP BY staff_id
    )
    WHERE isodow(day) <= 5
),
missing AS (
    SELECT *, number - row_number() OVER (PARTITION BY staff_id ORDER BY day) AS span
    FROM working ANTI JOIN logged_days USING (staff_id, day)
)
SELECT staff_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS working_days
FROM missing
GROUP BY staff_id, span

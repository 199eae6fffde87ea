WITH loads AS (
    SELECT DISTINCT staff_id, date_key,
        sum(h) OVER (PARTITION BY staff_id ORDER BY day RANGE INTERVAL 27 DAY PRECEDING) AS held
    FROM dated WHERE staff_id IS NOT NULL
)
SELECT staff_id, max(held)::DOUBLE AS peak_hours,
    first(date_key ORDER BY held DESC, date_key) AS peak_end_key,
    count(*) FILTER (held > 180) AS heavy_days
FROM loads
GROUP BY staff_id

WITH restated AS (
    SELECT month_key, client_id, analyst_id, sum(h)::DOUBLE AS hours
    FROM resolved WHERE client_id IS NOT NULL AND analyst_id IS NOT NULL GROUP BY ALL
)
SELECT month_key, client_id, analyst_id, s.hours AS stored_hours, r.hours AS restated_hours,
    CASE
        WHEN s.client_id IS NULL THEN 'added'
        WHEN r.client_id IS NULL THEN 'removed'
        WHEN abs(s.hours - r.hours) < 0.005 THEN 'same'
        ELSE 'changed'
    END AS change
FROM stored_progress s FULL JOIN restated r USING (month_key, client_id, analyst_id)
WHERE month_key IN (SELECT month_key FROM month_snapshots)

SELECT client, (year(later) * 100 + month(later))::INT AS run_month,
    sum(h)::DOUBLE AS total_hours, sum(h)::DOUBLE / 3 AS average
FROM (
    SELECT client, h, day + to_months(unnest([1, 2, 3])) AS later
    FROM dated JOIN named USING (project_id)
)
GROUP BY ALL

WITH series AS (
    SELECT client, month, coalesce(used, 0) AS used
    FROM (
        SELECT client,
            unnest(generate_series(min(month), DATE '2026-04-01', INTERVAL 1 MONTH)) AS month
        FROM client_months GROUP BY client
    ) LEFT JOIN client_months USING (client, month)
)
SELECT client, strftime(month, '%Y%m') AS month_key, used::DOUBLE AS hours,
    (used - lag(used) OVER in_turn)::DOUBLE AS month_change,
    (used - lag(used, 12) OVER in_turn)::DOUBLE AS year_change,
    (sum(used) OVER (in_turn ROWS 2 PRECEDING))::DOUBLE / 3 AS trailing_average
FROM series
WINDOW in_turn AS (PARTITION BY client ORDER BY month)

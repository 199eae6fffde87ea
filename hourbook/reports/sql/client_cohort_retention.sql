WITH members AS (
    SELECT client, min(month) AS first_month,
        unnest(generate_series(min(month), DATE '2026-04-01', INTERVAL 1 MONTH)) AS month
    FROM client_months GROUP BY client
)
SELECT strftime(first_month, '%Y%m') AS cohort,
    date_diff('month', first_month, month)::INT AS months_since,
    count(*) AS cohort_size, count(used) AS active_clients, count(used) / count(*) AS retention,
    coalesce(sum(used), 0)::DOUBLE AS hours
FROM members LEFT JOIN client_months USING (client, month)
GROUP BY ALL

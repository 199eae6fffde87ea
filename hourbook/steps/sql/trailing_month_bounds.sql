SELECT DISTINCT day, (date_trunc('month', day) - INTERVAL 3 MONTH)::DATE AS trailing_start,
    date_trunc('month', day)::DATE - 1 AS trailing_end
FROM entries
WHERE day IS NOT NULL

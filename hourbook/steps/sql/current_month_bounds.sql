SELECT DISTINCT day, date_trunc('month', day)::DATE AS month_start, last_day(day) AS month_end
FROM entries
WHERE day IS NOT NULL

SELECT DISTINCT day, date_key, month_key, day::VARCHAR AS iso_date
FROM entries
WHERE day IS NOT NULL

SELECT date_key, count(*) AS entries, day IS NOT NULL AS is_real,
    day::VARCHAR AS iso_date, month_key,
    strftime(date_trunc('month', day), '%Y%m%d')::INT AS month_start,
    strftime(last_day(day), '%Y%m%d')::INT AS month_end,
    strftime(date_trunc('month', day) - INTERVAL 3 MONTH, '%Y%m%d')::INT AS trailing_start,
    strftime(date_trunc('month', day) - INTERVAL 1 DAY, '%Y%m%d')::INT AS trailing_end
FROM entries
GROUP BY date_key, day, month_key

SELECT staff_id, isoyear(day)::INT AS iso_year, week(day)::INT AS iso_week,
    (sum(h) FILTER (isodow(day) = 1))::DOUBLE AS mon,
    (sum(h) FILTER (isodow(day) = 2))::DOUBLE AS tue,
    (sum(h) FILTER (isodow(day) = 3))::DOUBLE AS wed,
    (sum(h) FILTER (isodow(day) = 4))::DOUBLE AS thu,
    (sum(h) FILTER (isodow(day) = 5))::DOUBLE AS fri,
    (sum(h) FILTER (isodow(day) = 6))::DOUBLE AS sat,
    (sum(h) FILTER (isodow(day) = 7))::DOUBLE AS sun,
    sum(h)::DOUBLE AS hours
FROM dated
WHERE staff_id IS NOT NULL
GROUP BY ALL

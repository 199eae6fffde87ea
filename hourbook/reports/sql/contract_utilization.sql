SELECT client, used::DOUBLE AS total_hours, sold::DOUBLE AS contract_hours,
    used::DOUBLE / (3 * sold) AS utilization, (used - 3 * sold)::DOUBLE AS excess_hours,
    CASE WHEN used > 3 * sold THEN 'over' WHEN used < 1.5 * sold THEN 'under' ELSE 'within' END
        AS band,
    rank() OVER (ORDER BY used - 3 * sold DESC) AS excess_rank
FROM (SELECT client, inferred_type, total_hours AS used, contract_hours AS sold FROM summary)
WHERE inferred_type = 'monthly' AND sold > 0

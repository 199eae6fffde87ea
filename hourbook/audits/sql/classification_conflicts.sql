SELECT client, m.inferred_type AS monthly_type, w.inferred_type AS weekly_type,
    m.contract_hours::DOUBLE AS monthly_contract, w.contract_hours::DOUBLE AS weekly_contract,
    CASE
        WHEN monthly_type = weekly_type THEN 'contract'
        WHEN monthly_contract IS NOT DISTINCT FROM weekly_contract THEN 'type'
        ELSE 'both'
    END AS conflict
FROM summary m JOIN profile w USING (client)
WHERE monthly_type <> weekly_type OR monthly_contract IS DISTINCT FROM weekly_contract

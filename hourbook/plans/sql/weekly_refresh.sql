SELECT record, pos, month_key, client_id, analyst_id, name, client_type, hours, dated
FROM (
    SELECT 'client' AS record, pos, client_id, name, client_type, contract_hours AS hours,
        added_date AS dated
    FROM (FROM client_registry UNION ALL BY NAME FROM weekly_additions)
    UNION ALL BY NAME
    SELECT 'snapshot' AS record, month_key, snapshot_date AS dated
    FROM month_snapshots WHERE month_key <> '202605'
    UNION ALL BY NAME
    SELECT 'snapshot' AS record, '202605' AS month_key, DATE '2026-05-11' AS dated
    UNION ALL BY NAME
    SELECT 'progress' AS record, * FROM stored_progress WHERE month_key <> '202605'
    UNION ALL BY NAME
    SELECT 'progress' AS record, '202605' AS month_key, * FROM month_pairs
)

SELECT record, pos, month_key, client_id, analyst_id, name, client_type, hours, dated,
    avg_hours, monthly_hours, auto_added, extra
FROM (
    SELECT 'client' AS record, *, contract_hours AS hours, added_date AS dated FROM client_registry
    UNION ALL BY NAME
    SELECT 'snapshot' AS record, month_key, snapshot_date AS dated FROM month_snapshots
    UNION ALL BY NAME
    SELECT 'progress' AS record, * FROM stored_progress
)

SELECT * FROM monthly_registry

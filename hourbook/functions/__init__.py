"""Column expressions for text, date keys, hours, client ids and JSON members."""

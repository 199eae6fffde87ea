"""Data quality checks for invalid, missing or inconsistent data in the sources and saved state."""

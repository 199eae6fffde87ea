"""Data sources and sinks: Parquet, JDBC, JSON and the versioned store."""

"""Data sources and sinks: Parquet, JDBC, CSV exports and the table store."""

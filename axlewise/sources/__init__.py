"""Sources and sinks: topics, Parquet and SQL tables, the date-partitioned archive and synthetic load."""

"""Sources and sinks: Parquet directories, topics and the users table."""

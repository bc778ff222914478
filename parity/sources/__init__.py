"""Sources and sinks: parquet table folders, CSV, JDBC and snapshots."""

"""Sources and sinks: table folders, CSV landing files, Parquet layers, JDBC."""

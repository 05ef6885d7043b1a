"""Sources and sinks: declared schemas, table readers, writers, JDBC and ingest."""

"""Sources and sinks: Parquet tables, the stage extract, tab-separated releases, writers."""

"""Output sinks: Parquet tables and Excel workbooks."""

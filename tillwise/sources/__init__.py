"""Input sources: Parquet tables, CSV exports and submitted workbooks."""

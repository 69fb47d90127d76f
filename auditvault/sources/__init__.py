"""Reading inputs and keeping tables: Parquet tables, CSV seeds, the table store."""

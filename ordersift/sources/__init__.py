"""Reading and writing order data: Parquet tables, CSV files and raw CSV lines."""

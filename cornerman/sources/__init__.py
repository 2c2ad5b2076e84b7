"""Reading and writing tables: Parquet history, headed CSV exports, run folders."""

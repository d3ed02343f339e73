"""Source file readers and the Parquet tables that jobs write."""

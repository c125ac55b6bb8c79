"""Data I/O: table schemas, Parquet and CSV files, reports and versioned tables."""

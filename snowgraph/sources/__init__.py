"""Table schemas, scans, the order store and Parquet layouts."""

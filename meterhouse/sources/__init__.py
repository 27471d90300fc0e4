"""I/O for input datasets, file listings, scratch storage and versioned Parquet tables."""

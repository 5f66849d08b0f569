"""Storage for Parquet tables and intermediate results on any Hadoop-compatible file system."""

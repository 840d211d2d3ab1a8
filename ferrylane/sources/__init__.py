"""Data sources and sinks: Parquet, CSV, binary files, databases and the warehouse."""

"""Writers for text, day-partitioned Parquet and JDBC report tables."""

"""Source readers, schema definitions and Parquet output tables."""

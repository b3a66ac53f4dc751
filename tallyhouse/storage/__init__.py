"""Storage layer: shared scratch space, versioned Parquet tables and relational databases."""

"""Data quality: record-level alerts, table constraints, integrity checks and control totals."""

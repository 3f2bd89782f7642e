"""Readers and writers for inbox folders, versioned Parquet tables, models and result files."""

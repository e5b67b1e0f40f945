"""Readers and writers: parquet tables, versioned tables, broker records, feature hashes."""

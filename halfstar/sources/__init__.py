"""Readers and writers: Parquet datasets, raw ratings files, rating sheets, versioned tables and JSON reports."""

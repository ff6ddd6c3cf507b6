"""Readers and writers: Parquet inputs, raw and processed CSV, stored tables and databases."""

"""Batch jobs that load raw input into processed files, the warehouse, a database and dashboards."""

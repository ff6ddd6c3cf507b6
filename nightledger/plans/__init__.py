"""Transformations from raw tables to measures: cleaning, warehouse tables and semantic layer."""

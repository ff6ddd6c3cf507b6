"""Dashboard datasets and in-depth market analyses."""

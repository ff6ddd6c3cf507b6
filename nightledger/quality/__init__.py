"""Data quality: warehouse constraint checks, the quality report and raw input audits."""

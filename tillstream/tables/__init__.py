"""Parquet tables with atomic commits, and their registration in the session catalog."""

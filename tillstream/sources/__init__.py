"""Readers for landing zone files: typed scans, file listing, exactly-once ingestion and permissive parsers."""

"""Structured Streaming writers that process all available data, stop, and resume with exactly-once semantics."""

"""Structured Streaming jobs for incoming scans, score logs and CSV files."""

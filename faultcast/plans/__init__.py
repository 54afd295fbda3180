"""End-to-end batch jobs that combine operators and write resumable output directories."""

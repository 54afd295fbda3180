"""Readers for raw ARFF and CSV text, and fault-tolerant writers."""

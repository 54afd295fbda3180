"""Software defect prediction on Spark: ingest, profile, rebalance, train and evaluate."""

__version__ = "0.1.0"

"""Preprocessing and classifiers as ``pyspark.ml`` stages that compose with MLlib's built-in ones."""

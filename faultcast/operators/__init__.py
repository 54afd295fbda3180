"""DataFrame-to-DataFrame building blocks: profiling, preparation, search and evaluation."""

"""Binary classifiers that train on many datasets at once and store parameters in DataFrames."""

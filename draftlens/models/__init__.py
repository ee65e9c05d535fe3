"""Models trained on the stored tables. Training runs on Spark and returns its results as DataFrames."""

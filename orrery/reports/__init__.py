"""Read-only reports. Each takes a SparkSession and a source: a folder, a store or DataFrames."""

"""Jobs: each function takes a SparkSession and the folder holding the source
tables (``<table>.parquet``) and returns the job's result as a DataFrame."""

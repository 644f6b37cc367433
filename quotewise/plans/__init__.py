"""The named jobs.  Each takes ``(spark, base_dir)``, where ``base_dir`` holds
one Parquet dataset per input table, and returns a DataFrame."""

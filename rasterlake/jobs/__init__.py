"""Archive jobs: each function takes ``(spark, root)`` with ``root`` the folder of the
archive's Parquet tables, and returns the job's result as a DataFrame."""

"""End-to-end jobs.  Each public job takes ``(spark, data_dir)``: the folder
holding the source tables as ``<name>.parquet``, and returns a DataFrame."""

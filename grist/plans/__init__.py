"""Named queries. Each is a function of ``(spark, data_dir)`` returning a DataFrame,
where ``data_dir`` holds the input tables as ``<name>.parquet``."""

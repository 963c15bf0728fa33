"""Named jobs: each is a function of ``(spark, root)`` returning a DataFrame,
where ``root`` is the folder holding the tables as ``<name>.parquet``."""

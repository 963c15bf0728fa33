"""Storing intermediates that several branches of a plan read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder below
    ``spark.checkpoint.dir`` and return a frame reading it back. Used for
    intermediates that several branches of one plan read (such as the
    output slice of a report), which Spark would otherwise recompute per
    branch, rescanning and reshuffling the output table each time. Parquet
    keeps the copy compressed and lets each branch read only its columns."""
    import uuid

    from chainlens.session import checkpoint_dir

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/chainlens-materialized/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _MATERIALIZED.append(path)
    return spark.read.schema(df.schema).parquet(path)


# Folders written by materialize() in this process, for clear_materialized().
_MATERIALIZED: list[str] = []


def clear_materialized(spark) -> int:
    """Delete the folders that ``materialize`` wrote in this process. Call it
    once the results that read them have been written; returns how many
    folders were removed."""
    from chainlens.sources.outputs import hadoop_path

    removed = 0
    while _MATERIALIZED:
        path = _MATERIALIZED.pop()
        fs, p = hadoop_path(spark, path)
        if fs.exists(p) and fs.delete(p, True):
            removed += 1
    return removed

"""Streaming reads of ledger and quote tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.schemas import INPUT_SCHEMAS, LEDGER_SCHEMAS
from chainlens.sources.outputs import hadoop_path


def stream_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``root/<name>.<fmt>`` as a file stream with the declared schema.
    A folder is streamed file by file as files land in it; a single file is
    streamed from its parent folder with a file-name filter."""
    schema = LEDGER_SCHEMAS.get(name) or INPUT_SCHEMAS[name]
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    fs, p = hadoop_path(spark, path)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.{fmt}").load(root.rstrip("/"))

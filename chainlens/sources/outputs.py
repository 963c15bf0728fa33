"""Results as plain files that any reader of Parquet or CSV can open.

A report is written whole, each time into a new folder below its path named by
the time of the run; the newest finished one is current. Nothing is deleted, and
a write that stopped half way lacks Spark's ``_SUCCESS`` file and is passed
over. Histories and streams append to one folder instead."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: How histories and reports write times in CSV.
_CSV = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss"}


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path for it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def options(fmt: str) -> dict[str, str]:
    return _CSV if fmt == "csv" else {}


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Make ``df`` the current report at ``path``; returns the new folder. A CSV
    report without rows still has its header."""
    folder = f"{path.rstrip('/')}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).options(**options(fmt)).mode("errorifexists").save(folder)
    return folder


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """The current report at ``path``; without rows if none was finished."""
    fs, root = hadoop_path(spark, path)
    runs = sorted((str(s.getPath()) for s in fs.listStatus(root) if s.isDirectory()), reverse=True) if fs.exists(root) else []
    for folder in runs:
        if fs.exists(hadoop_path(spark, f"{folder}/_SUCCESS")[1]):
            return spark.read.schema(schema).format(fmt).options(**options(fmt)).load(folder)
    return spark.createDataFrame([], schema)

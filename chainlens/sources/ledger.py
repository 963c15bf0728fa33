"""Reading the ledger: seven tables with declared types, from files or over
JDBC."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.schemas import LEDGER_SCHEMAS


@dataclass(frozen=True)
class Ledger:
    """The seven ledger tables as read, repeated rows included.

    Operators remove repeated rows (same id) themselves, after their most
    selective join, so that deduplication never shuffles a whole table."""

    block: DataFrame
    tx: DataFrame
    tx_out: DataFrame
    tx_in: DataFrame
    ma_tx_out: DataFrame
    ma_tx_mint: DataFrame
    multi_asset: DataFrame


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One ledger table with its declared schema. A missing or unreadable
    path raises; it is never taken as an empty table."""
    schema = LEDGER_SCHEMAS[name]
    return spark.read.schema(schema).format(fmt).load(table_path(root, name, fmt))


def read_ledger(spark: SparkSession, root: str, fmt: str = "parquet") -> Ledger:
    """All seven tables from ``root/<table>.<fmt>``."""
    return Ledger(**{n: read_table(spark, root, n, fmt) for n in LEDGER_SCHEMAS})


def id_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """The smallest and largest id of a database table, from its index; none
    if it has no rows."""
    query = f"SELECT MIN(id) AS low, MAX(id) AS high FROM {table}"
    low, high = spark.read.options(**properties).format("jdbc").option("url", url).option("query", query).load().first()
    return None if low is None else (int(low), int(high))


def read_ledger_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    num_partitions: int = 64,
    bounds: dict[str, tuple[int, int]] | None = None,
) -> Ledger:
    """The ledger from a database, each table read as ``num_partitions``
    parallel ranges of its id. The ranges lie between the table's smallest and
    largest id, asked from the database unless ``bounds`` has them. Columns are
    cast to the declared schema."""
    frames = {}
    for name, schema in LEDGER_SCHEMAS.items():
        known = (bounds or {}).get(name) or id_bounds(spark, url, name, properties)
        ranges = {} if known is None else {
            "column": "id", "lowerBound": known[0], "upperBound": known[1] + 1, "numPartitions": num_partitions}
        df = spark.read.options(**properties).jdbc(url, name, **ranges)
        lower = {c.lower(): c for c in df.columns}
        frames[name] = df.select(
            *[df[lower[f.name.lower()]].cast(f.dataType).alias(f.name) for f in schema.fields]
        )
    return Ledger(**frames)

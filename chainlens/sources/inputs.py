"""Reading the wallet-side inputs: wallet lists, the protocol registry, a
saved history, candidate hash lists and price quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chainlens.functions import (
    ascii_digits_to_long,
    hex_hash_or_null,
    strip_ws,
)
from chainlens.sources.schemas import HISTORY_SCHEMA, INPUT_SCHEMAS


def read_input(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """An input table with its declared schema; raises when it is missing."""
    return (
        spark.read.schema(INPUT_SCHEMAS[name]).format(fmt)
        .load(f"{root.rstrip('/')}/{name}.{fmt}")
    )


def tracked_wallets(watch_wallets: DataFrame) -> DataFrame:
    """Distinct wallet addresses of the wallet list lines, outer white space
    removed and empty lines dropped. Case is kept: addresses are
    case-sensitive."""
    w = watch_wallets.select(strip_ws("line").alias("wallet"))
    return w.where(F.length("wallet") > 0).distinct()


def wallets_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Tracked wallets from plain text files, one address per line."""
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return tracked_wallets(lines)


def protocol_registry(protocol_addresses: DataFrame) -> DataFrame:
    """The registry of (protocol, route, address, priority), addresses
    stripped of outer white space, blank ones dropped, repeats removed."""
    r = protocol_addresses.select(
        "protocol", "route", strip_ws("address").alias("address"), "priority"
    )
    return r.where(F.length("address") > 0).distinct()


def registry_from_text(
    spark: SparkSession, path: str, protocol: str, route: str, priority: int
) -> DataFrame:
    """Registry rows for one protocol and route from an address list file."""
    lines = spark.read.text(path).select(
        F.lit(protocol).alias("protocol"), F.lit(route).alias("route"),
        F.col("value").alias("address"), F.lit(priority).cast("int").alias("priority"),
    )
    return protocol_registry(lines)


HEADER_TX_HASH, HEADER_BLOCK_ID, HEADER_TIMESTAMP = "tx_hash", "block_id", "timestamp"


# How a saved history writes times; read without a zone.
_SAVED_TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_saved_history(saved: DataFrame) -> DataFrame:
    """Typed rows of a saved history held as text: header rows dropped,
    repeats kept, ``block_id`` null unless it is all ASCII digits, and
    ``valid`` telling whether it is."""
    is_header = (
        (F.col("tx_hash") == HEADER_TX_HASH)
        & (F.col("block_id") == HEADER_BLOCK_ID)
        & (F.col("timestamp") == HEADER_TIMESTAMP)
    )
    rows = saved.where(~F.coalesce(is_header, F.lit(False)))
    block_id = ascii_digits_to_long("block_id")
    return rows.select(
        "wallet",
        "tx_hash",
        block_id.alias("block_id"),
        F.when(F.col("timestamp").rlike(_SAVED_TIME), F.col("timestamp").try_cast("timestamp_ntz")).alias("timestamp"),
        block_id.isNotNull().alias("valid"),
    )


def read_saved_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved history CSV (``tx_hash, block_id, timestamp`` plus ``wallet``)
    read as text with a declared schema. A history that does not exist gives
    an empty result; any other read error raises."""
    schema = INPUT_SCHEMAS["saved_history"]
    try:
        return spark.read.schema(schema).option("header", "true").csv(path)
    except AnalysisException as exc:
        if getattr(exc, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise




def clean_hash_lines(hash_lists: DataFrame) -> DataFrame:
    """Each supplied hash line with its lower-case hex form and a validity
    flag; invalid lines are kept and flagged so no count includes them."""
    h = hex_hash_or_null("line")
    return hash_lists.select("wallet", "line", h.alias("hash_hex"), h.isNotNull().alias("valid"))


def candidate_hashes(hash_lists: DataFrame) -> DataFrame:
    """Distinct valid candidate hashes per wallet, as bytes."""
    c = clean_hash_lines(hash_lists).where("valid")
    return c.select("wallet", F.unhex("hash_hex").alias("hash")).distinct()

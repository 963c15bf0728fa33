"""Loading the inputs that the named jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.sources.inputs import protocol_registry, read_input, tracked_wallets
from chainlens.sources.ledger import Ledger, read_ledger


def ledger(spark: SparkSession, root: str) -> Ledger:
    return read_ledger(spark, root)


def wallets(spark: SparkSession, root: str) -> DataFrame:
    return tracked_wallets(read_input(spark, root, "watch_wallets"))


def registry(spark: SparkSession, root: str) -> DataFrame:
    return protocol_registry(read_input(spark, root, "protocol_addresses"))

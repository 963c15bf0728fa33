"""Named jobs on exchange quotes and the dollar value of rewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions import day_of
from chainlens.operators import prices
from chainlens.operators import reports as rp
from chainlens.operators.sizing import materialize
from chainlens.plans.common import ledger, registry, wallets
from chainlens.sources.inputs import read_input
from chainlens.sources.outputs import write_report

USD_PAIR = "ADA/USD"


def price_ticks_clean(spark: SparkSession, root: str) -> DataFrame:
    """One valid quote per pair, source and quote time."""
    return prices.clean_ticks(read_input(spark, root, "price_ticks")).select(
        "pair", "source", "ts", "price", "volume", "received_at")


def write_rejected_ticks(spark: SparkSession, root: str, quarantine_path: str) -> str:
    """Write the ticks that fail validation; returns their folder."""
    return write_report(prices.rejected_ticks(read_input(spark, root, "price_ticks")), quarantine_path, "parquet")


def coin_airdrops(spark: SparkSession, root: str) -> DataFrame:
    """``wallet, txid, block_time, ada_amount`` of the coin airdrop report."""
    rep = rp.reward_report(ledger(spark, root), wallets(spark, root), registry(spark, root),
                           rp.COIN_AIRDROP, keep_keys=True)
    return rep.select("wallet", "txid", "block_time", "ada_amount")


def reward_fiat_value(spark: SparkSession, root: str) -> DataFrame:
    """Each coin airdrop valued at the latest ADA/USD quote at or before it."""
    # The rewards give the times to look up and take the prices; write them once.
    v = prices.with_price(materialize(coin_airdrops(spark, root)), "block_time", price_ticks_clean(spark, root), USD_PAIR)
    return v.select("wallet", "txid", "block_time", "ada_amount", "price_usd",
                    (F.col("ada_amount").cast("double") * F.col("price_usd")).alias("value_usd"))


def daily_reward_fiat_income(spark: SparkSession, root: str) -> DataFrame:
    """Dollar value of coin airdrop income per wallet and day."""
    v = reward_fiat_value(spark, root)
    return v.groupBy("wallet", day_of("block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rewards"), F.sum("ada_amount").cast("decimal(30,6)").alias("ada_amount"),
        F.sum("value_usd").alias("value_usd"),
        F.count(F.when(F.col("value_usd").isNull(), 1)).alias("unpriced"))

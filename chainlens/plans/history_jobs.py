"""Named jobs about wallet histories: full loads, resume cursors,
incremental syncs and checks of a saved history against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions import hash_to_hex, hex_hash_or_null
from chainlens.operators import history as hist
from chainlens.operators.sizing import materialize
from chainlens.plans.common import ledger, wallets
from chainlens.sources.inputs import parse_saved_history, read_input
from chainlens.sources.ledger import Ledger
from chainlens.sources.schemas import HISTORY_SCHEMA
from chainlens.sources.outputs import hadoop_path, options


def wallet_history(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger output paying a tracked wallet, with hash, block and time."""
    return hist.wallet_history(ledger(spark, root), wallets(spark, root))


def saved_history_parse(spark: SparkSession, root: str) -> DataFrame:
    """The saved history as typed rows, headers dropped, bad block ids flagged."""
    return parse_saved_history(read_input(spark, root, "saved_history"))


def history_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Per saved wallet, the highest valid block id (null if none)."""
    saved = read_input(spark, root, "saved_history")
    cursors = hist.block_cursors(parse_saved_history(saved))
    # A wallet whose only saved rows are headers still gets a row (no cursor).
    return saved.select("wallet").distinct().join(cursors, "wallet", "left")


def latest_saved_tx(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet, the saved row with the highest valid block id."""
    return hist.latest_saved(read_input(spark, root, "saved_history"))


def _tracked_cursors(spark: SparkSession, root: str, w: DataFrame) -> DataFrame:
    c = history_cursors(spark, root)
    return w.join(c, "wallet", "left").select("wallet", "cursor")


def incremental_history_sync(spark: SparkSession, root: str) -> DataFrame:
    """The new history rows of each tracked wallet after its saved cursor."""
    lg, w = ledger(spark, root), wallets(spark, root)
    return hist.wallet_history(lg, w, _tracked_cursors(spark, root, w))


def latest_history_txs(spark: SparkSession, root: str) -> DataFrame:
    """The five newest rows of each wallet's sync batch and the rest count."""
    return hist.newest_rows(incremental_history_sync(spark, root), 5)


def duplicate_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Transactions listed more than once in a wallet's history."""
    h = wallet_history(spark, root)
    g = h.groupBy("wallet", "tx_hash").agg(F.count(F.lit(1)).alias("outputs"))
    return g.where(F.col("outputs") >= 2)


def history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Saved transactions the ledger lacks, and ledger receipts up to the
    cursor that the saved history missed."""
    lg, w = ledger(spark, root), wallets(spark, root)
    saved = parse_saved_history(read_input(spark, root, "saved_history")).where("valid")
    saved = saved.join(w, "wallet", "left_semi")
    # Only ledger hashes that some saved row names are needed; the saved
    # hashes cut the transaction table
    # down before the anti-join, so it is never shuffled whole.
    saved_bin = saved.select(F.unhex(hex_hash_or_null("tx_hash")).alias("hash")).where(
        F.col("hash").isNotNull()).distinct()
    known = lg.tx.select("hash").join(saved_bin, "hash", "left_semi").select(
        hash_to_hex("hash").alias("tx_hash"))
    not_in = saved.join(known, "tx_hash", "left_anti").groupBy("wallet", "tx_hash").agg(
        F.count(F.lit(1)).alias("rows")).withColumn("status", F.lit("not_in_ledger"))
    cursors = hist.block_cursors(saved).where(F.col("cursor").isNotNull())
    h = hist.wallet_history(lg, w).join(cursors, "wallet").where(F.col("block_id") <= F.col("cursor"))
    missing = h.join(saved.select("wallet", "tx_hash").distinct(), ["wallet", "tx_hash"], "left_anti")
    missing = missing.groupBy("wallet", "tx_hash").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "status", F.lit("missing"))
    return not_in.unionByName(missing).select("wallet", "tx_hash", "status", F.col("rows").cast("long"))


# ---- keeping a history -------------------------------------------------

def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history at ``path``: CSV files with a header, the layout of a
    wallet's transactions file plus a leading wallet column."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).options(**options("csv")).csv(path)


def sync_history(spark: SparkSession, lg: Ledger, w: DataFrame, path: str) -> DataFrame:
    """Append what the history at ``path`` lacks, and return it. A history that
    does not exist yet is loaded in full; with nothing new nothing is written.

    What is lacking is counted for each wallet and transaction, so outputs,
    transactions and blocks may land in any order and late, and a sync that
    stopped half way is completed by the next one. All of a wallet's outputs are
    found by one scan of the output table, which has no block to resume from.
    To load anew, for example after blocks were rolled back, give a new path."""
    key = ["wallet", "tx_hash"]
    found = hist.wallet_history(lg, w).groupBy(*key, "block_id", "timestamp").agg(F.count("*").alias("n"))
    saved = read_history(spark, path).groupBy(*key).agg(F.count("*").alias("saved"))
    lacking = F.col("n") - F.coalesce("saved", F.lit(0))
    rows = found.join(saved, key, "left").where(lacking > 0)
    # Stored first: the history is read and written in one go otherwise.
    batch = materialize(rows.select(*HISTORY_SCHEMA.names, F.explode(F.array_repeat(F.lit(1), lacking.cast("int")))).drop("col"))
    if not batch.isEmpty():
        batch.write.options(**options("csv")).mode("append").csv(path)
    return batch

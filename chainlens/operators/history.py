"""Wallet histories: receipts of tracked wallets with transaction hash, block
id and block time, resume cursors, and incremental batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.functions import hash_to_hex
from chainlens.operators.flows import wallet_outputs
from chainlens.sources.ledger import Ledger


def output_context(outs: DataFrame, ledger: Ledger, tx_filter=None) -> DataFrame:
    """Adds ``tx_hash, block_id, block_index, timestamp`` (and ``epoch_no``)
    to outputs with a ``tx_id``. Outputs whose transaction or block is
    missing drop out (inner joins)."""
    tx = ledger.tx.select(
        F.col("id").alias("tx_id"), F.col("hash").alias("tx_hash_bin"), "block_id", "block_index"
    )
    if tx_filter is not None:
        tx = tx.where(tx_filter)
    block = ledger.block.select(
        F.col("id").alias("block_id"), F.col("time").alias("timestamp"), "epoch_no"
    )
    return outs.join(tx, "tx_id").join(block, "block_id")


def wallet_history(
    ledger: Ledger, wallets: DataFrame, cursors: DataFrame | None = None
) -> DataFrame:
    """One row per distinct output paying a tracked wallet whose transaction
    and block exist: ``wallet, tx_hash, block_id, timestamp``. A transaction
    paying the wallet twice gives two identical rows.

    With ``cursors`` (``wallet, cursor``) a wallet keeps only rows with
    ``block_id`` strictly above its cursor; a null or absent cursor keeps
    everything. When every wallet has a cursor, the smallest is also applied
    to the transaction scan so Parquet can skip row groups."""
    outs = wallet_outputs(ledger, wallets)
    tx_filter = None
    if cursors is not None:
        c = wallets.select("wallet").join(cursors.select("wallet", "cursor"), "wallet", "left")
        lo = c.agg(
            F.min("cursor").alias("lo"),
            F.count(F.when(F.col("cursor").isNull(), 1)).alias("open"),
        ).first()
        if lo is not None and lo["open"] == 0 and lo["lo"] is not None:
            tx_filter = F.col("block_id") > F.lit(lo["lo"])
    rows = output_context(outs, ledger, tx_filter)
    if cursors is not None:
        cur = cursors.select("wallet", "cursor")
        rows = rows.join(cur, "wallet", "left").where(
            F.col("cursor").isNull() | (F.col("block_id") > F.col("cursor"))
        )
    return rows.select(
        "wallet", hash_to_hex("tx_hash_bin").alias("tx_hash"), "block_id", "timestamp"
    )


def candidate_txs(ledger: Ledger, wallets: DataFrame, outs: DataFrame | None = None) -> DataFrame:
    """Distinct (wallet, transaction) pairs of the history, with
    ``txid, block_id, block_index, block_time, epoch_no``."""
    outs = outs if outs is not None else wallet_outputs(ledger, wallets)
    pairs = outs.select("wallet", "tx_id").distinct()
    rows = output_context(pairs, ledger)
    return rows.select(
        "wallet", "tx_id", hash_to_hex("tx_hash_bin").alias("txid"), "block_id",
        "block_index", F.col("timestamp").alias("block_time"), "epoch_no",
    )


def block_cursors(parsed_history: DataFrame) -> DataFrame:
    """Per wallet in a parsed saved history: the highest valid block id, or
    null when it has none."""
    return parsed_history.groupBy("wallet").agg(F.max("block_id").alias("cursor"))


def latest_saved(saved: DataFrame) -> DataFrame:
    """Per wallet, the valid saved row with the highest block id; ties go to
    the smallest hash text, then the smallest timestamp text."""
    from chainlens.functions import ascii_digits_to_long

    rows = saved.select(
        "wallet", "tx_hash", ascii_digits_to_long("block_id").alias("block_id"), "timestamp"
    ).where(F.col("block_id").isNotNull())
    best = rows.groupBy("wallet").agg(
        F.min(F.struct(
            (-F.col("block_id")).alias("nb"), F.col("tx_hash"), F.col("timestamp")
        )).alias("b")
    )
    return best.select(
        "wallet", F.col("b.tx_hash").alias("tx_hash"), (-F.col("b.nb")).alias("block_id"),
        F.col("b.timestamp").alias("timestamp"),
    )


def newest_rows(batch: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows per wallet (time descending, then hash), ranked,
    with how many more rows the wallet's batch holds. Spark plans the rank
    filter as a per-partition group limit before the final sort."""
    per_wallet = Window.partitionBy("wallet")
    order = per_wallet.orderBy(F.col("timestamp").desc(), F.col("tx_hash").asc())
    ranked = batch.select(
        "*", F.row_number().over(order).alias("rank"),
    ).where(F.col("rank") <= n)
    counts = batch.groupBy("wallet").agg(F.count(F.lit(1)).alias("rows"))
    return ranked.join(counts, "wallet").select(
        "wallet", F.col("rank").cast("int").alias("rank"), "tx_hash", "block_id", "timestamp",
        F.greatest(F.col("rows") - F.lit(n), F.lit(0)).cast("long").alias("remaining"),
    )

"""Structured Streaming jobs.

Each job reads ledger tables as file streams, keeps the few rows and columns
that matter, and appends them to a folder of Parquet files. Progress lives in
the checkpoint, and Spark's file sink lists each file once, so a run that was
stopped resumes without loss or repeats. Hashes, blocks and sums are joined when
the result is read (the ``..._view`` functions): transactions and blocks may
land at any time, and a stream holds no state for them.

Only balances need state, to match spends with outputs that arrive in another
order. It lives in RocksDB, so it can exceed an executor's memory; that setting
is applied to the starting query only and kept in its checkpoint for restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chainlens.functions import hash_to_hex, hour_start, ntz_micros, scaled, tx_date_text, zero_if_null
from chainlens.operators.matching import choose_route
from chainlens.operators.prices import valid_tick
from chainlens.sources.ledger import Ledger
from chainlens.streaming.sources import stream_table

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

WALLET_OUTPUTS = "wallet string, id long, tx_id long"
PAYMENTS = "protocol string, route string, address string, priority int, output_id long, tx_id long, value decimal(20,0)"
QUOTES = "pair string, ts timestamp_ntz, price double, source string, received_at timestamp_ntz"
MOVES = "wallet string, output_id long, value decimal(20,0), spent boolean"


@dataclass(frozen=True)
class StreamRun:
    """Where a stream keeps its progress and its rows."""

    checkpoint: str
    table_path: str

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(self.table_path)


def _start(writer: DataStreamWriter, spark: SparkSession, run: StreamRun, available_now: bool) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", run.checkpoint)
    previous = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
    try:
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, previous)
    if available_now:
        query.awaitTermination()
    return query


def _append(rows: DataFrame, run: StreamRun, available_now: bool) -> StreamingQuery:
    return _start(rows.writeStream.format("parquet").option("path", run.table_path), rows.sparkSession, run, available_now)


def _in_blocks(rows: DataFrame, ledger: Ledger) -> DataFrame:
    """``rows`` with the hash and block of their transactions."""
    tx = ledger.tx.select(F.col("id").alias("tx_id"), "hash", "block_id")
    block = ledger.block.select(F.col("id").alias("block_id"), "time")
    return rows.join(tx, "tx_id").join(block, "block_id")


def history_stream(
    spark: SparkSession, root: str, wallets: DataFrame, run: StreamRun,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the outputs that pay a tracked wallet as they stream in."""
    outs = stream_table(spark, root, "tx_out", max_files_per_trigger=max_files_per_trigger)
    mine = outs.join(wallets.select("wallet"), outs.address == F.col("wallet")).select("wallet", "id", "tx_id")
    return _append(mine, run, available_now)


def history_view(spark: SparkSession, run: StreamRun, ledger: Ledger) -> DataFrame:
    """The history of the outputs streamed so far whose transaction and block
    have landed, repeated deliveries once."""
    return _in_blocks(run.read(spark, WALLET_OUTPUTS).distinct(), ledger).select(
        "wallet", hash_to_hex("hash").alias("tx_hash"), "block_id", F.col("time").alias("timestamp"))


def payment_stream(
    spark: SparkSession, root: str, registry: DataFrame, run: StreamRun,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the outputs that pay a registered protocol address."""
    outs = stream_table(spark, root, "tx_out", max_files_per_trigger=max_files_per_trigger).select(
        F.col("id").alias("output_id"), "tx_id", F.col("address").alias("paid"), "value")
    paid = outs.join(registry, F.col("paid") == F.col("address")).select(
        "protocol", "route", "address", "priority", "output_id", "tx_id", "value")
    return _append(paid, run, available_now)


def matches_view(spark: SparkSession, run: StreamRun, ledger: Ledger) -> DataFrame:
    """One match per protocol and transaction landed, with the route chosen
    among all its payments streamed so far."""
    return _in_blocks(choose_route(run.read(spark, PAYMENTS)), ledger).select(
        "protocol", "tx_id", hash_to_hex("hash").alias("txid"), "route", "address",
        tx_date_text("time").alias("tx_date")).distinct()


def hourly_view(spark: SparkSession, run: StreamRun, ledger: Ledger) -> DataFrame:
    """Payments and coin per protocol and hour of block time."""
    paid = run.read(spark, PAYMENTS).select("protocol", "output_id", "tx_id", "value").distinct()
    per_tx = paid.groupBy("protocol", "tx_id").agg(F.count(F.lit(1)).alias("payments"), F.sum("value").alias("value"))
    timed = _in_blocks(per_tx, ledger).select(
        "protocol", "tx_id", "payments", "value", hour_start("time").alias("window_start")).distinct()
    return timed.groupBy("protocol", "window_start").agg(
        F.sum("payments").alias("payments"), scaled(F.sum("value")).cast("decimal(30,6)").alias("coin"))


def _latest(quotes: DataFrame) -> DataFrame:
    """Per pair the quote with the greatest ts, then the latest received_at,
    the smallest source and the lowest price."""
    best = F.min(F.struct(
        (-ntz_micros("ts")).alias("nt"), (-ntz_micros("received_at")).alias("nr"), "source", "price", "ts", "received_at"))
    return quotes.groupBy("pair").agg(best.alias("b")).select("pair", "b.ts", "b.price", "b.source", "b.received_at")


def latest_price_stream(
    spark: SparkSession, root: str, run: StreamRun, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the latest valid quote per pair of each batch of ticks. A batch
    that is written again adds the same rows, which change no result."""
    ticks = stream_table(spark, root, "price_ticks", max_files_per_trigger=max_files_per_trigger).where(valid_tick())

    def handle(batch: DataFrame, _: int) -> None:
        _latest(batch).write.mode("append").parquet(run.table_path)

    return _start(ticks.writeStream.foreachBatch(handle), spark, run, available_now)


def prices_view(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The latest valid quote per pair, in whatever order ticks arrived."""
    return _latest(run.read(spark, QUOTES))


def balance_stream(
    spark: SparkSession, root: str, wallets: DataFrame, run: StreamRun,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each output that pays a tracked wallet, and each again when it is
    spent. A spend is matched by a join of both streams that waits for
    whichever side arrives later; repeats are dropped on both sides."""
    outs = stream_table(spark, root, "tx_out", max_files_per_trigger=max_files_per_trigger)
    ins = stream_table(spark, root, "tx_in", max_files_per_trigger=max_files_per_trigger)
    mine = outs.join(wallets.select("wallet"), outs.address == F.col("wallet")).select(
        "wallet", F.col("id").alias("output_id"), "tx_id", "index", "value").dropDuplicates(["output_id"])
    spends = ins.select("tx_out_id", "tx_out_index").dropDuplicates(["tx_out_id", "tx_out_index"])
    spent = mine.join(spends, (mine.tx_id == spends.tx_out_id) & (mine.index == spends.tx_out_index))
    kept = ["wallet", "output_id", "value"]
    moves = mine.select(*kept, F.lit(False).alias("spent")).unionByName(spent.select(*kept, F.lit(True).alias("spent")))
    return _append(moves, run, available_now)


def balances_view(spark: SparkSession, run: StreamRun, wallets: DataFrame) -> DataFrame:
    """Coin and number of unspent outputs of every tracked wallet."""
    sign = F.when(F.col("spent"), -1).otherwise(1)
    held = run.read(spark, MOVES).groupBy("wallet").agg(
        F.sum(F.col("value") * sign).alias("value"), F.sum(sign).alias("outputs"))
    return wallets.select("wallet").join(held, "wallet", "left").select(
        "wallet", scaled(zero_if_null("value")).alias("balance"),
        zero_if_null("outputs").cast("long").alias("unspent_outputs"))

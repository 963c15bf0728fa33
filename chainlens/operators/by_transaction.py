"""The ledger with all that a transaction spent and created in one row.

Most reports ask what a transaction took from an address and what it gave back.
In the tables as exported each of them has to match inputs with outputs, and
outputs with tokens, again. Here that is done once. Rows are stored in buckets of
their transaction, so jobs that group or join by transaction need no shuffle. A
row is as small as a transaction, whose size the chain limits."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions import hash_to_hex
from chainlens.session import checkpoint_dir
from chainlens.sources.ledger import Ledger

_HELD = "array<struct<output_id:bigint,address:string,value:decimal(20,0),tokens:array<struct<ident:bigint,quantity:decimal(20,0)>>>>"


def _or_empty(column: str, kind: str) -> Column:
    return F.coalesce(column, F.array().cast(kind))


def transactions(ledger: Ledger) -> DataFrame:
    """``tx_id, txid, block_id, block_time, fee, inputs, outputs,
    unresolved_inputs`` for every transaction that any table names. Inputs are
    the outputs spent, each once; both lists are in order of output id and their
    tokens in order of asset. What a missing row would tell is null."""
    # Addresses are most of the ledger. An output's travels twice: to the
    # transaction that created it and from there to the one that spends it.
    outs = ledger.tx_out.select("id", "tx_id", "index", "address", "value").repartition("tx_id").distinct()
    tokens = ledger.ma_tx_out.select("id", "ident", "quantity", "tx_out_id").distinct().groupBy("tx_out_id").agg(
        F.array_sort(F.collect_list(F.struct("ident", "id", "quantity"))).alias("t"))
    tokens = tokens.select(F.col("tx_out_id").alias("id"), F.transform("t", lambda t: F.struct(t["ident"], t["quantity"])).alias("tokens"))
    tokens = tokens.join(ledger.tx_out.select("id", "tx_id").distinct(), "id").select(
        F.col("id").alias("holder"), F.col("tx_id").alias("creator"), "tokens")
    # Matched by transaction alone, where the outputs are; a difference of zero
    # finds the output among the transaction's few.
    held = F.struct(
        F.col("id").alias("output_id"), "address", "value",
        _or_empty("tokens", "array<struct<ident:bigint,quantity:decimal(20,0)>>").alias("tokens"))
    outs = outs.join(tokens, (F.col("tx_id") == F.col("creator")) & (F.col("id") - F.col("holder") == 0), "left").select(
        "tx_id", "index", held.alias("held"))
    ins = ledger.tx_in.select("id", F.col("tx_in_id").alias("spender"), F.col("tx_out_id").alias("creator"), F.col("tx_out_index").alias("at")).repartition("creator").distinct()
    spent = ins.join(outs, (F.col("creator") == F.col("tx_id")) & (F.col("at") - F.col("index") == 0), "left").select(
        F.col("spender").alias("tx_id"), F.col("held").alias("spent"), F.when(F.col("held").isNull(), 1).otherwise(0).alias("lost"))
    tx = ledger.tx.select(F.col("id").alias("tx_id"), "hash", "block_id", "fee")
    block = ledger.block.select(F.col("id").alias("block_id"), F.col("time").alias("block_time"))
    known = tx.join(block, "block_id", "left").select("tx_id", F.struct("hash", "block_id", "block_time", "fee").alias("known"))

    # All sides are dealt by transaction, so that they are grouped in place.
    sides = outs.select("tx_id", F.col("held").alias("created")).unionByName(
        spent.repartition("tx_id"), allowMissingColumns=True).unionByName(known.repartition("tx_id"), allowMissingColumns=True)
    return sides.groupBy("tx_id").agg(
        F.max("known").alias("known"), F.array_sort(F.collect_set("spent")).alias("inputs"),
        F.array_sort(F.collect_list("created")).alias("outputs"), F.sum("lost").alias("lost")).select(
        "tx_id", hash_to_hex("known.hash").alias("txid"), "known.block_id", "known.block_time", "known.fee", _or_empty("inputs", _HELD).alias("inputs"),
        _or_empty("outputs", _HELD).alias("outputs"), F.coalesce("lost", F.lit(0)).cast("long").alias("unresolved_inputs"))


def store(rows: DataFrame, buckets: int | None = None) -> DataFrame:
    """``transactions`` written below ``spark.checkpoint.dir`` as a new table in
    buckets of ``tx_id``. Jobs of the same catalog find it by its name, which is
    in the plan; its files are plain Parquet."""
    spark, name = rows.sparkSession, f"ledger_by_transaction_{uuid.uuid4().hex}"
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out like the buckets, so that a task writes one file and not one for each.
    rows.repartition(n, "tx_id").write.bucketBy(n, "tx_id").sortBy("tx_id").format("parquet").option(
        "path", f"{checkpoint_dir(spark)}/{name}").saveAsTable(name)
    return spark.table(name)


def address_legs(stored: DataFrame, *columns: str) -> DataFrame:
    """``tx_id, address, value, tokens, sign``: each output a transaction
    created (1) or spent (-1), with further ``columns`` of the transaction."""
    def signed(side: str, sign: int) -> Column:
        return F.transform(side, lambda o: F.struct(o["address"].alias("address"), o["value"].alias("value"), o["tokens"].alias("tokens"), F.lit(sign).alias("sign")))

    legs = F.explode(F.concat(signed("outputs", 1), signed("inputs", -1)))
    return stored.select("tx_id", *columns, legs.alias("leg")).select("tx_id", *columns, "leg.*")


def token_trades(stored: DataFrame) -> DataFrame:
    """``tx_id, address, asset_id, coin, tokens`` (sizes, base units) wherever an
    address gave or took exactly one asset against more coin than the fee."""
    # Coin counts as one more asset, so that one pass over the stored rows, which
    # lie together by transaction, has all sums.
    amounts = F.concat(
        F.array(F.struct(F.lit(True).alias("is_coin"), F.lit(None).cast("long").alias("asset_id"), (F.col("value") * F.col("sign")).alias("amount"))),
        F.transform("tokens", lambda t: F.struct(F.lit(False).alias("is_coin"), t["ident"].alias("asset_id"), (t["quantity"] * F.col("sign")).alias("amount"))))
    owner = ["tx_id", "fee", "block_time", "address"]
    legs = address_legs(stored.where("block_time IS NOT NULL"), "fee", "block_time")
    sums = legs.select(*owner, F.inline(amounts)).groupBy(*owner, "is_coin", "asset_id").agg(F.sum("amount").alias("amount"))
    token = ~F.col("is_coin") & (F.col("amount") != 0)
    nets = sums.groupBy(*owner).agg(
        F.count_if(token).alias("n"), F.min(F.when(token, F.col("asset_id"))).alias("asset_id"),
        F.min(F.when(token, F.col("amount"))).alias("tokens"), F.min(F.when(F.col("is_coin"), F.col("amount"))).alias("coin"))
    return nets.where((F.col("n") == 1) & (F.signum("coin") == -F.signum("tokens")) & (F.abs("coin") > F.col("fee"))).select(
        "tx_id", "address", "asset_id", "block_time", F.abs("coin").alias("coin"), F.abs("tokens").alias("tokens"))

"""Wallet-side flows: which outputs pay a wallet, which of them a transaction
spends, and the coin and token amounts that move.

Everything is built on *legs*: one row per (wallet, transaction, output)
with sign +1 when the transaction created the output (a receipt) and -1 when
it spent it. Any measure (coin, pooled tokens, one asset) is a signed sum of
legs, so received, spent and net always agree.

Scale notes: the wallet table is small enough for Spark to broadcast, so the hot
wallet that owns a large share of the outputs never lands in a single
shuffle partition. Repeated ledger rows are removed after the wallet filter,
not on whole tables. Inputs are joined on (creating transaction, index),
which is unique per output, so that join has no skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import scaled, zero_if_null
from chainlens.operators.sizing import materialize
from chainlens.sources.ledger import Ledger


def resolve_inputs(ledger: Ledger) -> DataFrame:
    """Every input with the output it spends. ``tx_in.tx_out_id`` is the
    creating *transaction*; the output is found by (transaction, index)."""
    ins = ledger.tx_in.select(
        F.col("id").alias("input_id"), F.col("tx_in_id").alias("spending_tx_id"),
        "tx_out_id", "tx_out_index",
    )
    outs = ledger.tx_out.select(
        F.col("id").alias("output_id"), "tx_id", "index", "address", "value"
    )
    j = ins.join(outs, (ins.tx_out_id == outs.tx_id) & (ins.tx_out_index == outs.index))
    # Repeated deliveries go after the join. With the join's keys among the
    # columns, rows are already where the distinct needs them: no new shuffle.
    rows = j.select("input_id", "spending_tx_id", "output_id", "address", "value", "tx_id", "index").distinct()
    return rows.drop("tx_id", "index")


def wallet_outputs(ledger: Ledger, wallets: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct outputs paying a tracked wallet exactly:
    ``wallet, output_id, tx_id, index, value``. ``deduplicated`` says the
    ledger's outputs hold no repeated rows (as in an ``output_slice``)."""
    w = wallets.select("wallet")
    o = ledger.tx_out.select(
        F.col("id").alias("output_id"), "tx_id", "index", "address", "value"
    )
    j = o.join(w, o.address == w.wallet).select("wallet", "output_id", "tx_id", "index", "value")
    # Repeated deliveries are identical rows, so a distinct over the narrow
    # projection removes them without first() aggregates.
    return j if deduplicated else j.distinct()


def output_slice(ledger: Ledger, addresses: DataFrame) -> Ledger:
    """The ledger with ``tx_out`` cut down, in one scan, to the distinct
    outputs paying one of ``addresses`` (column ``address``), written once
    under ``spark.checkpoint.dir``. Jobs that need outputs of the tracked
    wallets and of the protocol addresses then read the output table once
    instead of once per use."""
    from dataclasses import replace

    a = addresses.select("address").distinct()
    o = ledger.tx_out.select("id", "tx_id", "index", "address", "value")
    cut = o.join(a, "address", "left_semi").distinct()
    return replace(ledger, tx_out=materialize(cut))


def spent_wallet_outputs(
    ledger: Ledger, outs: DataFrame, spending_txs: DataFrame | None = None
) -> DataFrame:
    """Wallet outputs with the transactions that spend them:
    ``wallet, spending_tx_id, output_id, value`` (one row per spending
    transaction and output). ``spending_txs`` (column ``tx_id``) restricts the
    inputs read before the join."""
    ins = ledger.tx_in.select(
        F.col("tx_in_id").alias("spending_tx_id"), "tx_out_id", "tx_out_index"
    )
    if spending_txs is not None:
        keep = spending_txs.select(F.col("tx_id").alias("spending_tx_id")).distinct()
        ins = ins.join(keep, "spending_tx_id", "left_semi")
    j = ins.join(outs, (ins.tx_out_id == outs.tx_id) & (ins.tx_out_index == outs.index))
    return j.select("wallet", "spending_tx_id", "output_id", "value").distinct()


def wallet_legs(
    ledger: Ledger, wallets: DataFrame, pairs: DataFrame | None = None,
    outs: DataFrame | None = None,
) -> DataFrame:
    """Legs ``wallet, tx_id, output_id, value, sign``. With ``pairs``
    (``wallet, tx_id``) only those transactions are measured, and only their
    inputs are read."""
    outs = outs if outs is not None else materialize(wallet_outputs(ledger, wallets))
    received = outs.select("wallet", "tx_id", "output_id", "value", F.lit(1).alias("sign"))
    spent = spent_wallet_outputs(ledger, outs, pairs).select(
        "wallet", F.col("spending_tx_id").alias("tx_id"), "output_id", "value",
        F.lit(-1).alias("sign"),
    )
    legs = received.unionByName(spent)
    if pairs is not None:
        legs = legs.join(pairs.select("wallet", "tx_id").distinct(), ["wallet", "tx_id"], "left_semi")
    return legs


def token_rows(ledger: Ledger, output_ids: DataFrame) -> DataFrame:
    """Distinct token rows ``output_id, ident, quantity`` on the given
    outputs (column ``output_id``)."""
    ma = ledger.ma_tx_out.select(
        F.col("id").alias("ma_id"), F.col("tx_out_id").alias("output_id"), "ident", "quantity"
    )
    keep = output_ids.select("output_id").distinct()
    return ma.join(keep, "output_id", "left_semi").distinct()


def tokens_per_output(ledger: Ledger, output_ids: DataFrame) -> DataFrame:
    """Per output: pooled token quantity and number of token rows."""
    return token_rows(ledger, output_ids).groupBy("output_id").agg(
        F.sum("quantity").alias("token_qty"), F.count(F.lit(1)).alias("token_rows")
    )


def coin_flows(legs: DataFrame) -> DataFrame:
    """``wallet, tx_id, received, spent, net`` in base units (decimal)."""
    rec = F.sum(F.when(F.col("sign") > 0, F.col("value")))
    spe = F.sum(F.when(F.col("sign") < 0, F.col("value")))
    g = legs.groupBy("wallet", "tx_id").agg(
        zero_if_null(rec).cast("decimal(38,0)").alias("received"),
        zero_if_null(spe).cast("decimal(38,0)").alias("spent"),
    )
    return g.withColumn("net", (F.col("received") - F.col("spent")).cast("decimal(38,0)"))


def coin_flows_scaled(legs: DataFrame) -> DataFrame:
    f = coin_flows(legs)
    return f.select(
        "wallet", "tx_id", scaled("received").alias("received"),
        scaled("spent").alias("spent"), scaled("net").alias("net"),
    )


def coin_token_flows(
    ledger: Ledger, legs: DataFrame, coin_per_token_row: bool = False
) -> DataFrame:
    """``wallet, tx_id, net_coin, net_tokens`` in base units. Tokens of all
    assets are pooled. With ``coin_per_token_row`` each output's coin counts
    once per token row it holds (and once when it holds none), the way a
    sum taken after a left join to the token rows counts it."""
    tok = tokens_per_output(ledger, legs)
    j = legs.join(tok, "output_id", "left")
    weight = (
        F.greatest(zero_if_null("token_rows"), F.lit(1)) if coin_per_token_row else F.lit(1)
    )
    coin = F.col("sign") * F.col("value") * weight
    toks = F.col("sign") * zero_if_null("token_qty")
    return j.groupBy("wallet", "tx_id").agg(
        zero_if_null(F.sum(coin)).cast("decimal(38,0)").alias("net_coin"),
        zero_if_null(F.sum(toks)).cast("decimal(38,0)").alias("net_tokens"),
    )


def asset_flows(ledger: Ledger, legs: DataFrame) -> DataFrame:
    """Per (wallet, tx_id, asset): token units received, spent and net."""
    rows = token_rows(ledger, legs)
    j = legs.join(rows, "output_id")
    rec = F.sum(F.when(F.col("sign") > 0, F.col("quantity")))
    spe = F.sum(F.when(F.col("sign") < 0, F.col("quantity")))
    g = j.groupBy("wallet", "tx_id", F.col("ident").alias("asset_id")).agg(
        zero_if_null(rec).cast("decimal(38,0)").alias("received"),
        zero_if_null(spe).cast("decimal(38,0)").alias("spent"),
    )
    return g.withColumn("net", (F.col("received") - F.col("spent")).cast("decimal(38,0)"))


def largest_token_output(
    ledger: Ledger, legs: DataFrame, asset_ids: DataFrame | None = None,
    pairs_with_zero: bool = True,
) -> DataFrame:
    """Per (wallet, tx_id) with a receipt: the largest single token quantity
    on the transaction's outputs paying the wallet and its asset (smallest
    asset id on a tie). Gross, change included. ``asset_ids`` (column
    ``asset_id``) limits the token rows considered; an empty choice gives 0
    and a null asset."""
    received = legs.where(F.col("sign") > 0)
    rows = token_rows(ledger, received)
    if asset_ids is not None:
        ids = asset_ids.select(F.col("asset_id").alias("ident")).distinct()
        rows = rows.join(ids, "ident", "left_semi")
    j = received.select("wallet", "tx_id", "output_id").join(rows, "output_id")
    best = j.groupBy("wallet", "tx_id").agg(
        F.min(F.struct((-F.col("quantity")).alias("nq"), F.col("ident"))).alias("b")
    ).select("wallet", "tx_id", (-F.col("b.nq")).cast("decimal(38,0)").alias("amount"),
             F.col("b.ident").alias("asset_id"))
    if not pairs_with_zero:
        return best
    pairs = received.select("wallet", "tx_id").distinct()
    return pairs.join(best, ["wallet", "tx_id"], "left").select(
        "wallet", "tx_id", zero_if_null("amount").cast("decimal(38,0)").alias("amount"), "asset_id"
    )

"""Which token policies addresses held at given transactions.

A holding lasts from the transaction after the one that created the output to
the one that spends it. An address is asked about at many transactions and may
hold thousands of policies, so the two are never paired. The transactions up to
each moment at which a holding begins or ends are counted instead, and the
difference of two counts is the number that fall between.

Addresses are long texts that hardly compress and would be most of what is moved
between tasks. They are told apart by a digest of 16 bytes, the ``holder``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions import hash_to_hex
from chainlens.operators.windows import ordered_slices, running_sum
from chainlens.sources.ledger import Ledger

FOREVER = (1 << 63) - 1


def holder(address: str = "address") -> Column:
    """The first 16 bytes of the address's SHA-256."""
    return F.unhex(F.substring(F.sha2(address, 256), 1, 32)).alias("holder")


def holding_changes(ledger: Ledger) -> DataFrame:
    """``holder, policy, at, change``: 1 where an address begins to hold a
    policy, after transaction ``at``, and -1 where it holds it for the last time."""
    spends = ledger.tx_in.groupBy(F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index")).agg(F.min("tx_in_id").alias("spender"))
    policies = ledger.multi_asset.select(F.col("id").alias("ident"), "policy")
    held = ledger.ma_tx_out.select("ident", F.col("tx_out_id").alias("id")).join(policies, "ident").select("id", "policy").distinct()
    # A repeated output begins and ends as often as it is repeated.
    outs = ledger.tx_out.select("id", "tx_id", "index", holder()).join(held, "id").join(spends, ["tx_id", "index"], "left")
    times = outs.withColumn("until", F.coalesce("spender", F.lit(FOREVER))).where("until > tx_id")
    both = F.inline(F.array(F.struct(F.col("tx_id").alias("at"), F.lit(1).alias("step")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"))))
    steps = times.select("holder", "policy", both).groupBy("holder", "policy", "at").agg(F.sum("step").alias("step")).where("step <> 0")
    keys = ["holder", "policy"]
    count = running_sum(ordered_slices(steps, [*keys, "at"]), keys, ["at"], F.col("_slice"), "step", "after")
    before = F.col("after") - F.col("step")
    return count.where((F.col("after") == 0) | (before == 0)).select(
        *keys, "at", F.when(before == 0, 1).otherwise(-1).alias("change"))


def holders(changes: DataFrame, asked: DataFrame) -> DataFrame:
    """``kind, policy_hex, holders``: how many rows of ``asked`` (``kind, holder,
    tx_id``, distinct) held each policy before their transaction. ``changes`` are
    stored ``holding_changes``."""
    points = asked.select("kind", "holder", F.col("tx_id").alias("at"), F.lit(None).cast("binary").alias("policy"), F.lit(0).alias("change"), F.lit(1).alias("n"))
    # The transaction that spends an output still counts it as held: what is
    # asked at a moment comes before the changes of that moment.
    marks = changes.join(asked.select("kind", "holder").distinct(), "holder").select(
        "kind", "holder", "at", "policy", "change", F.lit(0).alias("n"))
    keys = ["kind", "holder"]
    order = ["at", "later", "policy"]
    line = ordered_slices(points.union(marks).withColumn("later", F.abs("change")), [*keys, *order])
    counted = running_sum(line, keys, order, F.col("_slice"), "n", "so_far")
    return counted.where("change <> 0").groupBy("kind", hash_to_hex("policy").alias("policy_hex")).agg(
        F.sum(-F.col("change") * F.col("so_far")).alias("holders")).where("holders > 0")


def gains(ledger: Ledger) -> DataFrame:
    """``tx_id, holder`` wherever a transaction paid an address more than it
    spent of it, over the whole ledger."""
    # Dealt once as the inputs need them; what was created reads the same rows.
    outs = ledger.tx_out.select("id", "tx_id", "index", holder(), "value").repartition("tx_id", "index").distinct()
    ins = ledger.tx_in.select(F.col("tx_in_id").alias("spender"), F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index")).distinct()
    spent = ins.join(outs, ["tx_id", "index"]).select(F.col("spender").alias("tx_id"), "holder", (-F.col("value")).alias("value"))
    return outs.select("tx_id", "holder", "value").union(spent).groupBy("tx_id", "holder").agg(
        F.sum("value").alias("net")).where("net > 0").select("tx_id", "holder")

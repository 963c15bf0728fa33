"""Where coin comes to rest: the parts of a transaction's coin that end in
unspent outputs and in fees, after any number of spends.

A transaction's coin is divided among places, where it rests, and later
transactions, which divide it further. A round replaces later transactions by
their own parts, for all transactions at once, so that the steps a part has
covered can double with each round. Two things keep the table small: only
transactions with few onward parts are replaced while rows are many, and
transactions that nothing leads to are dropped. Parts too small to matter are
set aside; what they add up to is known, and a result that they would change is
computed again without setting any aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.sizing import materialize
from chainlens.sources.ledger import Ledger

# Places stand beside transaction ids, which are positive.
TRACKED, PROTOCOL, OTHER, FEES, SET_ASIDE = -1, -2, -3, -4, -5
#: How far set-aside parts may change a share.
TOLERANCE = 5e-7


def output_ends(ledger: Ledger, tracked: DataFrame, protocols: DataFrame) -> DataFrame:
    """``tx_id, address, value, next`` for each output: the transaction that
    spends it first, or the place where its coin rests. ``tracked`` and
    ``protocols`` hold an ``address`` each; a tracked one is no protocol's. Only
    tracked addresses are kept, the others are null."""
    places = tracked.select("address", F.lit(TRACKED).alias("place")).union(
        protocols.select("address", F.lit(PROTOCOL))).groupBy("address").agg(F.max("place").alias("place"))
    spends = ledger.tx_in.where("tx_in_id > tx_out_id").groupBy(
        F.col("tx_out_id").alias("tx_id"), F.col("tx_out_index").alias("index")).agg(F.min("tx_in_id").alias("spender"))
    # Addresses are most of an output's size, so they give way to places first.
    outs = ledger.tx_out.select("id", "tx_id", "index", "address", "value").join(places, "address", "left").select(
        "id", "tx_id", "index", F.when(F.col("place") == TRACKED, F.col("address")).alias("address"), "value", "place")
    return outs.join(spends, ["tx_id", "index"], "left").distinct().select(
        "tx_id", "address", "value", F.coalesce("spender", "place", F.lit(OTHER)).cast("long").alias("next"))


def _shares(amounts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, next, share`` of ``keys, next, value``."""
    sums = amounts.where("value > 0").groupBy(*keys, "next").agg(F.sum("value").cast("double").alias("part"))
    return sums.join(sums.groupBy(*keys).agg(F.sum("part").alias("whole")), keys).select(
        *keys, "next", (F.col("part") / F.col("whole")).alias("share"))


def _linked(parts: DataFrame, least: float) -> DataFrame:
    """``parts`` (``tx_id, next, share, wanted``) added up and stored, each row
    with its transaction's number of ``onward`` parts, how many parts have ``led``
    to it, and whether it is the transaction's ``head`` row. Transactions neither
    wanted nor led to drop out. Parts below ``least`` are set aside."""
    # Parts that meet again are added up before they are moved, then few are left.
    sums = parts.groupBy("tx_id", "next", "wanted").agg(F.sum("share").alias("share"))
    sums = sums.withColumn("next", F.when((F.col("next") > 0) & (F.col("share") < least), SET_ASIDE).otherwise(F.col("next")))
    led = sums.where("next > 0").groupBy(F.col("next").alias("tx_id")).agg(F.count("*").alias("led"))
    one = Window.partitionBy("tx_id")
    counted = sums.withColumns({
        "onward": F.count_if(F.col("next") > 0).over(one), "head": F.row_number().over(one.orderBy("next")) == 1})
    return materialize(counted.join(led, "tx_id", "left").where("wanted OR led > 0"))


def _follow(parts: DataFrame, wanted: DataFrame, least: float, growth: int) -> DataFrame:
    """``parts`` (``tx_id, next, share``) of the ``wanted`` transactions
    (``tx_id``) with places only in ``next``. Parts below ``least`` are set aside."""
    most, ended = None, []
    parts = parts.join(wanted.withColumn("wanted", F.lit(True)), "tx_id", "left").withColumn("wanted", F.coalesce("wanted", F.lit(False)))
    # Numbers of onward parts are rounded up to powers of two, so few rows reach the driver.
    size = F.when(F.col("onward") < 2, 1).otherwise(F.pow(2, F.ceil(F.log2("onward")))).cast("long")
    while True:
        parts = _linked(parts, least)
        # What has come to rest is read from here at the end and not carried along.
        ended.append(parts.where("wanted AND onward = 0").select("tx_id", "next", "share"))
        # How often transactions with so many onward parts are led to.
        led_to = parts.where("head AND led > 0").groupBy(size.alias("size")).agg(
            F.sum("led").alias("links"), F.sum(F.col("led") * F.col("onward")).alias("then")).orderBy("size").collect()
        if not led_to:
            return reduce(DataFrame.union, ended)
        rows = sum(r.links for r in led_to)
        most = most or growth * rows
        # The smallest are always replaced, or nothing would move on.
        limit = led_to[0].size
        for r in led_to:
            rows += r.then - r.links
            if r.size > limit and rows > most:
                break
            limit = r.size
        further = parts.where((F.col("led") > 0) & (size <= limit)).select(
            F.col("tx_id").alias("next"), F.col("next").alias("_next"), F.col("share").alias("_share"))
        moved = parts.where("next > 0").select("tx_id", "next", "share", "wanted").join(further, "next", "left").select(
            "tx_id", F.coalesce("_next", "next").alias("next"), (F.col("share") * F.coalesce("_share", F.lit(1.0))).alias("share"), "wanted")
        # A transaction at rest may yet be reached through one that is replaced now.
        rest = parts.where("next < 0 AND (onward > 0 OR led > 0)").select("tx_id", "next", "share", F.expr("wanted AND onward > 0").alias("wanted"))
        parts = rest.union(moved)


def resting_shares(ledger: Ledger, ends: DataFrame, starts: DataFrame, least: float = 1e-9, growth: int = 2) -> DataFrame:
    """``wallet, tx_id, tracked_share, protocol_share, other_share, fee_share``
    for each of ``starts`` (``wallet, tx_id``): where the coin that the
    transaction paid the wallet rests. ``ends`` are stored ``output_ends``.
    ``growth`` is how many times the links between transactions may multiply."""
    fees = ledger.tx.select("id", "fee").distinct().select(F.col("id").alias("tx_id"), F.lit(FEES).cast("long").alias("next"), F.col("fee").alias("value"))
    parts = materialize(_shares(ends.select("tx_id", "next", "value").union(fees), ["tx_id"]))
    # Coin whose spender has neither outputs nor a fee counts as a fee.
    nowhere = parts.where("next > 0").select(F.col("next").alias("tx_id")).distinct().join(parts, "tx_id", "left_anti").select(
        "tx_id", F.lit(FEES).cast("long").alias("next"), F.lit(1.0).alias("share"))
    paid = ends.withColumnRenamed("address", "wallet").join(starts, ["wallet", "tx_id"], "left_semi")
    first = materialize(_shares(paid, ["wallet", "tx_id"]))
    wanted = materialize(first.where("next > 0").select(F.col("next").alias("tx_id")).distinct())
    parts = parts.union(nowhere)
    while True:
        rest = _follow(parts, wanted, least, growth).select(
            F.col("tx_id").alias("next"), F.col("next").alias("place"), F.col("share").alias("_share"))
        reached = first.join(rest, "next", "left").withColumns({
            "place": F.coalesce("place", "next"), "share": F.col("share") * F.coalesce("_share", F.lit(1.0))})

        def at(place: int):
            return F.coalesce(F.sum(F.when(F.col("place") == place, F.col("share"))), F.lit(0.0))

        shares = materialize(reached.groupBy("wallet", "tx_id").agg(
            at(TRACKED).alias("tracked_share"), at(PROTOCOL).alias("protocol_share"), at(OTHER).alias("other_share"),
            at(FEES).alias("fee_share"), at(SET_ASIDE).alias("aside")))
        if (shares.agg(F.max("aside")).first()[0] or 0) <= TOLERANCE:
            break
        least = 0.0
    known = 1 - F.col("aside")
    return shares.select("wallet", "tx_id", *[(F.col(c) / known).alias(c) for c in ("tracked_share", "protocol_share", "other_share", "fee_share")])

"""First-in-first-out lots: what is left of each receipt after later spends.

All coin that a wallet ever gained is laid out on one axis, oldest first. A
receipt is a range of that axis, its lot. Spends use the axis up from the left,
so a spend is a range too, and what a spend takes from a lot is where both
overlap. A spend beyond the coin that is left only takes what is there.

That needs, for each row, the sum of all changes up to it and the lowest value
that sum ever had. Both combine over slices of a wallet's rows, so a wallet with
a large share of all rows is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.windows import last_known, ordered_slices


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,0)")


def lot_ranges(flows: DataFrame, order: list[str]) -> DataFrame:
    """``flows`` (``wallet``, ``net`` in base units, and ``order``, which must
    be strict within a wallet) with ``start`` and ``end`` on the wallet's axis:
    of the lot where ``net`` is positive, of what is used where it is negative
    (empty if nothing was left). Rows without a change drop out."""
    s = ordered_slices(flows.where("net <> 0"), ["wallet", *order])
    rows = Window.partitionBy("wallet", "_slice").orderBy(*order)
    until = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gain = F.greatest("net", _zero())
    local = s.select("*", F.sum("net").over(until).alias("_sum"), F.sum(gain).over(until).alias("_gained"))
    local = local.select("*", F.min("_sum").over(rows.rowsBetween(Window.unboundedPreceding, -1)).alias("_low"))

    slices = local.groupBy("wallet", "_slice").agg(
        F.min("_sum").alias("low"), F.sum("net").alias("total"), F.sum(gain).alias("gained"))
    before = Window.partitionBy("wallet").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offset = slices.select("*", *[F.coalesce(F.sum(c).over(before), _zero()).alias(f"{c}_before") for c in ("total", "gained")])
    offset = offset.select(
        "wallet", "_slice", "total_before", "gained_before",
        F.least(F.min(F.col("total_before") + F.col("low")).over(before), _zero()).alias("low_before"))

    j = local.join(offset, ["wallet", "_slice"])
    gained = F.col("gained_before") + F.col("_gained")
    low = F.least("low_before", F.col("total_before") + F.col("_low"))
    held = F.col("total_before") + F.col("_sum") - F.col("net") - low  # before this row
    j = j.withColumns({"_to": gained, "_held": held})
    used_to = F.col("_to") - F.col("_held") + F.least(-F.col("net"), F.col("_held"))
    lot = F.col("net") > 0
    return j.select(
        *flows.columns, F.when(lot, F.col("_to") - F.col("net")).otherwise(F.col("_to") - F.col("_held")).cast("decimal(38,0)").alias("start"),
        F.when(lot, F.col("_to")).otherwise(used_to).cast("decimal(38,0)").alias("end"))


def with_remaining(ranges: DataFrame) -> DataFrame:
    """The lots of ``lot_ranges`` with ``remaining``, in base units."""
    used = ranges.where("net < 0").groupBy("wallet").agg(F.max("end").alias("used"))
    left = F.col("end") - F.coalesce("used", _zero())
    lots = ranges.where("net > 0").join(used, "wallet", "left")
    return lots.withColumn("remaining", F.greatest(_zero(), F.least("net", left)).cast("decimal(38,0)")).drop("used")


def lot_uses(ranges: DataFrame) -> DataFrame:
    """``wallet, lot, use, amount``: how much of each lot each spend takes
    (``tx_id`` of both rows of ``lot_ranges``, amount in base units).

    Lots and spends are put on the axis by where they start. From one start to
    the next, the coin belongs to the latest lot and the latest spend before."""
    kind = F.col("net") > 0
    point = F.struct("tx_id", "end")
    starts = ranges.where("end > start").select(
        "wallet", F.col("start").alias("at"), F.when(kind, point).alias("lot"), F.when(~kind, point).alias("use"))
    # A lot and a spend may start together; they are one point.
    points = starts.groupBy("wallet", "at").agg(F.max("lot").alias("lot"), F.max("use").alias("use"))
    covered = last_known(points, ["wallet"], ["at"], ["lot", "use"])
    # A point's stretch ends with its lot or its spend, whichever is first,
    # and the next point lies exactly there as long as coin is used.
    amount = F.least("lot.end", "use.end") - F.col("at")
    return covered.select(
        "wallet", F.col("lot.tx_id").alias("lot"), F.col("use.tx_id").alias("use"), amount.cast("decimal(38,0)").alias("amount")
    ).where("use IS NOT NULL AND amount > 0")

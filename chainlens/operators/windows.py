"""Ordered window computations that stay balanced when one group holds a
large share of the rows.

A plain ``Window.partitionBy(group).orderBy(...)`` sends each group to one
task, so a hot wallet would be sorted by a single task. These helpers add a
*bucket* column that splits each group into ordered slices (for example a
range of block ids or a day): the window runs per (group, bucket), and the
boundary values (a running total, the previous row) come from one summary
row per (group, bucket), which is small however the rows are skewed. The
results equal those of the plain window.

Where no column tells good buckets, ``ordered_slices`` lets Spark sample the
rows and cut them into ranges of like size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.sizing import materialize


def running_sum(
    df: DataFrame, group: list[str], order: list[str], bucket: Column, value: str, out: str
) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the group's rows up to
    and including this one in ``order``. ``bucket`` must not decrease along
    ``order`` within a group."""
    b = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_local", F.sum(value).over(local_w))
    totals = b.groupBy(*group, "_bucket").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bucket", F.sum("_total").over(before).alias("_offset"))
    j = local.join(offsets, [*group, "_bucket"])
    return j.withColumn(out, F.col("_local") + F.coalesce("_offset", F.lit(0))).drop(
        "_bucket", "_local", "_offset")


def previous_row(
    df: DataFrame, group: list[str], order: list[str], bucket: Column, cols: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """``df`` with ``prefix + c`` for each of ``cols``: the values of the
    previous row of the group in ``order`` (null for the first row). The
    order must be strict and ``bucket`` must not decrease along it."""
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    lagged = b.select("*", F.row_number().over(w).alias("_pos"),
                      *[F.lag(c).over(w).alias(prefix + c) for c in cols])
    last = b.groupBy(*group, "_bucket").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    before = Window.partitionBy(*group).orderBy("_bucket")
    carry = last.select(*group, "_bucket", F.lag("_last").over(before).alias("_carry"))
    j = lagged.join(carry, [*group, "_bucket"])
    for c in cols:
        j = j.withColumn(prefix + c, F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(prefix + c)))
    return j.drop("_bucket", "_pos", "_carry")


def ordered_slices(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with ``_slice``, which does not decrease along ``order`` and holds
    about as many rows as any other. Stored, because the sampled borders differ
    when they are drawn again."""
    return materialize(df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id()))


def last_known(df: DataFrame, group: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its latest value that is not
    null, in the group's ``order`` up to and including the row."""
    s = ordered_slices(df, [*group, *order])
    within = Window.partitionBy(*group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    position = F.struct(*order)
    ends = s.groupBy(*group, "_slice").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), position)).alias(c) for c in columns])
    carried = ends.select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col("_slice").alias("_before"),
        *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in columns])
    local = s.select("*", *[F.last(c, ignorenulls=True).over(within).alias(f"_local_{c}") for c in columns])
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group] + [F.col("_slice") == F.col("_before")]
    return local.join(carried, same).select(
        *[F.coalesce(f"_local_{c}", f"_{c}").alias(c) if c in columns else c for c in df.columns])

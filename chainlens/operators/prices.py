"""Exchange quotes: validation, deduplication and the latest quote at a time.

The lookup pairs no events with quotes. Both lie on one time line for each pair
of currencies, which is cut into slices of like size, and each event takes the
last quote before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import ntz_micros
from chainlens.operators.windows import last_known


def valid_tick(price_col: str = "price"):
    p = F.col(price_col)
    return p.isNotNull() & (p > 0) & ~F.isnan(p) & (p < F.lit(float("inf")))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """One row per (pair, source, ts) among valid ticks: the latest
    ``received_at``, then the lowest price."""
    ok = ticks.where(valid_tick())
    best = ok.groupBy("pair", "source", "ts").agg(
        F.min(F.struct(
            (-ntz_micros("received_at")).alias("nr"),
            F.col("price"), F.col("volume"), F.col("received_at"),
        )).alias("b")
    )
    return best.select(
        "pair", "source", "ts", F.col("b.price").alias("price"), F.col("b.volume").alias("volume"),
        F.col("b.received_at").alias("received_at"),
    )


def rejected_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.where(~F.coalesce(valid_tick(), F.lit(False)))


def latest_quotes(times: DataFrame, quotes: DataFrame) -> DataFrame:
    """``pair, time, price`` for each distinct row of ``times`` (``pair``,
    ``time``): the price of the pair's quote with the greatest ``ts`` not after
    the time; among quotes at that ts the latest ``received_at``, then the
    smallest source. Null when no quote precedes."""
    asked = times.select("pair", F.col("time").alias("t"), F.lit(None).cast("struct<price:double>").alias("quote"), F.lit(True).alias("asked"))
    # One quote for each time, so that order among its sources is settled here.
    best = quotes.groupBy("pair", F.col("ts").alias("t")).agg(
        F.min(F.struct((-ntz_micros("received_at")).alias("r"), "source", "price")).alias("b"))
    known = best.select("pair", "t", F.struct("b.price").alias("quote"), F.lit(False).alias("asked"))
    points = asked.distinct().unionByName(known)
    found = last_known(points, ["pair"], ["t", "asked"], ["quote"]).where("asked")
    return found.select("pair", F.col("t").alias("time"), F.col("quote.price").alias("price"))


def with_price(events: DataFrame, time: str, quotes: DataFrame, pair: str, out: str = "price_usd") -> DataFrame:
    """``events`` with ``out``, the pair's latest price at the event's time
    (see ``latest_quotes``). Many events at one instant, such as a large airdrop
    in one block, cost one lookup."""
    times = events.select(F.lit(pair).alias("pair"), F.col(time).alias("time"))
    found = latest_quotes(times, quotes.where(F.col("pair") == pair)).select(F.col("time").alias("_time"), F.col("price").alias(out))
    return events.join(found, events[time].eqNullSafe(found["_time"]), "left").drop("_time")

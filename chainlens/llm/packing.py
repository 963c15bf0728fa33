"""Packing documents into training sequences by bulk-synchronous best fit.

Sequences with a gap and waiting pieces are ranked by size. Each round sweeps
the sizes downwards and gives every piece the smallest free gap that holds
it; where pieces compete for gaps of one size, their ranks decide. The gaps
shrink, new sequences open for what cannot fit, and the next round begins.

Sizes lie between 1 and the capacity, so the driver sees counts by size only,
never rows. Ranks within a size are computed in salted slices: a size that a
third of all pieces share is still spread over many tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.llm import spans
from chainlens.llm.tokens import crc32, encoder
from chainlens.operators.sizing import materialize

SLICES = 32
_PIECE = "key long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of each text with ``end_id`` appended, cut into pieces of
    ``capacity`` tokens of which the first may be shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in spans.pieces(batches, "text"):
            found, bounds = encoder(vocabulary).encode(rows.column("text"))
            found = np.insert(found, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            out = []
            for k, a, b in zip(rows.column("key").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                cuts = [a, *range(a + ((b - a) % capacity or capacity), b + 1, capacity)]
                out += [(k, i, x - a, y - x, crc32(found[x:y])) for i, (x, y) in enumerate(zip(cuts, cuts[1:]))]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                             ["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(run, _PIECE)


def _ranked(df: DataFrame, size: str, order: list[str]) -> tuple[DataFrame, dict[int, int]]:
    """``df`` with ``rank``, from 0 within each ``size``, and the counts by
    size. ``df`` must be stored, for it is read twice."""
    spark = df.sparkSession
    sliced = df.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(SLICES)))
    counts = sliced.groupBy(size, "slice").count().collect()  # at most capacity x SLICES rows
    totals: dict[int, int] = {}
    offsets = []
    for row in sorted(counts, key=lambda r: (r[0], r[1])):
        offsets.append((row[0], row[1], totals.get(row[0], 0)))
        totals[row[0]] = totals.get(row[0], 0) + row[2]
    table = spark.createDataFrame(offsets, f"{size} long, slice long, before long")
    window = Window.partitionBy(size, "slice").orderBy(*order)
    ranked = sliced.withColumn("within", F.row_number().over(window) - 1).join(F.broadcast(table), [size, "slice"])
    return ranked.withColumn("rank", F.col("before") + F.col("within")).drop("slice", "before", "within"), totals


@dataclass
class _Waiting:
    """Pieces not yet placed: of each size, all but the first ``taken``."""

    counts: dict[int, int]
    taken: dict[int, int]

    def left(self, size: int) -> int:
        return self.counts.get(size, 0) - self.taken.get(size, 0)

    def take(self, size: int, n: int) -> int:
        first = self.taken.get(size, 0)
        self.taken[size] = first + n
        return first

    def volume(self) -> int:
        return sum(size * self.left(size) for size in self.counts)


def _sweep(gaps: dict[int, int], waiting: _Waiting, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(gap, first gap rank, end, piece size, first piece rank)``: each
    piece, from the largest down, gets the smallest gap still free."""
    free: list[list[int]] = []
    runs = []
    for size in range(capacity, 0, -1):
        if gaps.get(size):
            free.append([size, 0, gaps[size]])
        while free and waiting.left(size):
            gap, first, end = free[-1]
            n = min(end - first, waiting.left(size))
            runs.append((gap, first, first + n, size, waiting.take(size, n)))
            free[-1][1] += n
            if first + n == end:
                free.pop()
    return runs


def _opened(spark: SparkSession, waiting: _Waiting, count: int, base: int, capacity: int) -> DataFrame:
    """``count`` new sequences numbered from ``base``, each with one of the
    largest waiting pieces."""
    runs, at = [], 0
    for size in sorted(waiting.counts, reverse=True):
        n = min(waiting.left(size), count - at)
        if n:
            runs.append((at, at + n - 1, size, waiting.take(size, n)))
            at += n
    table = spark.createDataFrame(runs, "low long, high long, size long, first long")
    blocks = table.select("*", F.explode(F.expr("sequence(low, high, 100000L)")).alias("block"))
    rows = blocks.repartition("low", "block").select(
        "*", F.explode(F.expr("sequence(block, least(block + 99999L, high))")).alias("n"))
    return rows.select(
        (F.col("n") + base).alias("sequence_id"), (F.lit(capacity) - F.col("size")).alias("gap"), "size",
        (F.col("first") + F.col("n") - F.col("low")).alias("rank"), F.lit(0).cast("long").alias("offset"))


def _matched(bins: DataFrame, runs: list[tuple[int, int, int, int, int]], capacity: int) -> DataFrame:
    """The ranked sequences with the piece that each receives, if any."""
    table = bins.sparkSession.createDataFrame(runs, "gap long, low long, high long, size long, first long")
    inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    joined = bins.alias("b").join(F.broadcast(table).alias("r"), (F.col("b.gap") == F.col("r.gap")) & inside, "left")
    return joined.select(
        "sequence_id", (F.col("b.gap") - F.coalesce("size", F.lit(0))).alias("gap"), "size",
        (F.col("first") + F.col("rank") - F.col("low")).alias("rank"), (F.lit(capacity) - F.col("b.gap")).alias("offset"))


def pack_pieces(pieces: DataFrame, capacity: int, size: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, in
    sequences without holes of at most ``capacity``. ``size`` must be between
    1 and ``capacity``; equal rows are separate pieces; an empty table gives
    an empty one."""
    spark = pieces.sparkSession
    columns = pieces.columns
    pieces = materialize(pieces.withColumn(size, F.col(size).cast("long")))
    ranked, counts = _ranked(pieces, size, columns)
    waiting, gaps, opened = _Waiting(counts, {}), {}, 0
    bins, rounds = None, []
    while waiting.volume():
        parts, runs = [], []
        if gaps:
            runs = _sweep(gaps, waiting, capacity)
            parts.append(_matched(bins, runs, capacity))
        after = dict(gaps)
        for gap, first, end, taken, _ in runs:
            after[gap] -= end - first
            after[gap - taken] = after.get(gap - taken, 0) + end - first
        free = sum(gap * n for gap, n in after.items())
        widest = max([0, *(gap for gap, n in after.items() if n)])
        homeless = sum(s * waiting.left(s) for s in waiting.counts if s > widest)
        need = -(-max(waiting.volume() - free, homeless) // capacity)
        if need > 0:
            parts.append(_opened(spark, waiting, need, opened, capacity))
            opened += need
        placed = materialize(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))
        rounds.append(placed.where("size IS NOT NULL"))
        if waiting.volume():
            smallest = min(s for s in waiting.counts if waiting.left(s))
            bins, gaps = _ranked(placed.where(F.col("gap") >= smallest).select("sequence_id", "gap"), "gap", ["sequence_id"])
    if not rounds:
        return pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    found = rounds[0]
    for more in rounds[1:]:
        found = found.unionByName(more)
    found = found.select(F.col("size").alias(size), "rank", "sequence_id", "offset")
    return ranked.join(found, [size, "rank"]).select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document (an integer ``key``; null text is
    empty; rows that repeat a key are separate documents): its place in the
    document, the CRC-32 of its ids, and its sequence and offset there."""
    return pack_pieces(token_pieces(docs, vocabulary, capacity, end_id, key, text), capacity).withColumnRenamed("key", key)

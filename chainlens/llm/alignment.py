"""Aligning the tokens of two tokenizers.

Both tokenizers cut the same bytes. Where tokens of both end, a group of
tokens closes. The alignment of a range of bytes is a fragment: an open head
before its first such cut, closed groups, and an open tail after its last one.
Joining fragments is associative, so long documents are cut into byte ranges
that are aligned in different tasks and joined in a tree. No token of either
vocabulary reaches from a letter into a following space, hence a text is made
of units that begin with a space; each worker keeps the fragments of those it
has met."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import accumulate, chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm import spans
from chainlens.llm.pair_merges import byte_letters
from chainlens.operators.sizing import materialize

MAX_UNITS = 400_000  # kept by a worker; beyond them it starts anew
RANGE_BYTES = 1 << 16
FAN_IN = 8
_WIDE_SPACE, _UNIT_SPACE = re.compile(r"\s "), re.compile(r"(?<=\S) (?!\Z)")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


class Fragment(NamedTuple):
    """``groups`` and the open tokens around them, as ids of A and B. A
    fragment without a cut is all head."""

    head: tuple[list[int], list[int]]
    groups: list[str]
    tail: tuple[list[int], list[int]]
    cut: bool


EMPTY = Fragment(([], []), [], ([], []), False)
START = EMPTY._replace(cut=True)  # a text begins with a cut


def _join(one: tuple[list[int], list[int]], two: tuple[list[int], list[int]]) -> tuple[list[int], list[int]]:
    return one[0] + two[0], one[1] + two[1]


def written(group: tuple[list[int], list[int]]) -> str:
    return "|".join(",".join(map(str, side)) for side in group)


def joined(one: Fragment, two: Fragment) -> Fragment:
    """The fragment of both ranges, the second right behind the first."""
    if not two.cut:
        if not one.cut:
            return Fragment(_join(one.head, two.head), [], one.tail, False)
        return one._replace(tail=_join(one.tail, two.head))
    if not one.cut:
        return two._replace(head=_join(one.head, two.head))
    middle = _join(one.tail, two.head)
    return Fragment(one.head, one.groups + ([written(middle)] if middle[0] or middle[1] else []) + two.groups, two.tail, True)


def fragment(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> Fragment:
    """The fragment of tokens given as (end, id)."""
    cuts = sorted({end for end, _ in a} & {end for end, _ in b})
    parts, i, j = [], 0, 0
    for cut in cuts:
        k, m = i, j
        while k < len(a) and a[k][0] <= cut:
            k += 1
        while m < len(b) and b[m][0] <= cut:
            m += 1
        parts.append(([t for _, t in a[i:k]], [t for _, t in b[j:m]]))
        i, j = k, m
    rest = [t for _, t in a[i:]], [t for _, t in b[j:]]
    if not cuts:
        return Fragment(rest, [], ([], []), False)
    return Fragment(parts[0], list(map(written, parts[1:])), rest, True)


class Aligner:
    def __init__(self, byte_vocabulary: str, piece_model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_vocabulary), SentencePieceProcessor(model_file=piece_model)
        self.a.encode_special_tokens = True
        byte = {letter: i for i, letter in enumerate(byte_letters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(map(byte.__getitem__, token)) if all(c in byte for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁ ][▁ ]", p) for p in pieces):
            raise ValueError(f"{piece_model} has pieces that go on behind a word")
        self.b_bytes = [
            bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_size, self.b_size = (np.array(list(map(len, names))) for names in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        new: list[str] = []

        class Units(dict):
            def __missing__(self, unit: str) -> int:
                self[unit] = place = len(self)
                new.append(unit)
                return place

        self.units, self.new = Units(), new
        self.groups: list[str] = []  # of each unit; they are closed on both sides
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)  # pairs of ids as a * pieces + b
        self.counts = np.zeros((0, 3), np.int64)  # tokens of A, of B and groups of each unit; -1 where the bytes differ

    def tokens(self, units: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of A and of B of units given without their first space, and
        whether neither tokenizer alters the unit."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {u}" for u in units], add_special_tokens=False)]
        b = self.b.encode(units, num_threads=1)
        same = np.ones(len(units), bool)
        for at in range(0, len(units), 500):  # compared together, and alone only where they differ
            rows = range(at, min(at + 500, len(units)))
            if not self._same(units[at : at + 500], a[at : at + 500], b[at : at + 500]):
                same[at : at + 500] = [self._same([units[i]], [a[i]], [b[i]]) for i in rows]
        return a, b, same

    def _same(self, units: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        raw = "".join([f" {u}" for u in units]).encode()
        return all(b"".join(map(names.__getitem__, chain.from_iterable(ids))) == raw for names, ids in ((self.a_bytes, a), (self.b_bytes, b)))

    def placed(self, ids: tuple[list[int], list[int]], at: int) -> list[list[tuple[int, int]]]:
        """Tokens of A and of B with the ends of their bytes, from ``at`` on."""
        return [
            list(zip(accumulate([len(names[t]) for t in side], initial=at), [0, *side]))[1:]
            for names, side in zip((self.a_bytes, self.b_bytes), ids)]

    def _learn(self) -> None:
        """Align the units met for the first time, all in one pass: every end
        of a token is a link between the tokens of A and B that cover it."""
        if not self.new:
            return
        a, b, same = self.tokens(self.new)
        sides = []
        for ids, size in ((a, self.a_size), (b, self.b_size)):
            count = np.fromiter(map(len, ids), np.int64, len(ids)) * same
            flat = np.fromiter(chain.from_iterable(compress(ids, same)), np.int64, count.sum())
            sides.append((count, flat, np.cumsum(size[flat])))
        (n_a, a_ids, a_end), (n_b, b_ids, b_end) = sides
        ends = np.union1d(a_end, b_end)
        i, j = np.searchsorted(a_end, ends), np.searchsorted(b_end, ends)
        cuts = ends[(a_end[i] == ends) & (b_end[j] == ends)]
        last = np.append(0, a_end)[np.cumsum(n_a)]  # where each unit ends
        links, groups = (np.diff(np.searchsorted(e, last, side="right"), prepend=0) for e in (ends, cuts))

        place = np.concatenate([2 * np.searchsorted(cuts, a_end), 2 * np.searchsorted(cuts, b_end) + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a_ids, b_ids])[order]
        mark = np.where(np.append(place[1:] != place[:-1], True)[: len(place)], 1 + place % 2, 0)
        until = np.cumsum(n_a + n_b)
        mark[until[same] - 1] = 3
        names = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(mark)), "")
        written_ = pc.binary_join(pa.ListArray.from_arrays(np.append(0, until).astype(np.int32), names), "")

        self.groups += written_.to_pylist()
        self.counts = np.concatenate([self.counts, np.where(same[:, None], np.stack([n_a, n_b, groups], axis=1), -1)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(links)])
        self.links = np.concatenate([self.links, a_ids[i] * len(self.b_bytes) + b_ids[j]])
        self.new.clear()

    def find(self, texts: list[str]) -> list[list[int]]:
        """The places of the units of each text."""
        if len(self.units) > MAX_UNITS:
            self._forget()
        out = [list(map(self.units.__getitem__, split_units(t))) for t in texts]
        self._learn()
        return out

    def pairs(self, units: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of ids in some units, and how often each occurs."""
        unit = np.array(units, np.int64)
        end = self.ends[unit + 1]
        size = end - self.ends[unit]
        own = np.repeat(end - np.cumsum(size), size) + np.arange(size.sum())
        return np.unique(self.links[own], return_counts=True)


def split_units(text: str) -> list[str]:
    """A text cut at each space, not its last character, that follows
    something else than white space; these spaces are left out."""
    if text[:1] == " " or text[-1:] == " " or _WIDE_SPACE.search(text):
        return _UNIT_SPACE.split(text)
    return text.split(" ")


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_vocabulary, piece_model)


_FOUND = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>, block long"
_ARROW = pa.schema([
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())), ("block", pa.int64())])
_PART = (
    "row long, part long, same boolean, n_a long, n_b long, cut boolean, head_a array<int>, head_b array<int>, "
    "groups array<string>, tail_a array<int>, tail_b array<int>, pairs array<long>, times array<int>")
_NOTHING = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "pairs": [], "times": []}


def align_tokens(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, key: str = "doc_id", text: str = "text", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """The alignment of each text's tokens: ``key``, numbers of tokens, groups
    and links, ``groups`` (``a1,a2|b1;a3|b2``, decimal ids), and the distinct
    linked ``pairs`` (a * pieces of B + b) with their ``times``. ``block`` says
    which rows were aligned together (see ``score_links``).

    Null and empty texts, and those that a tokenizer alters, have no tokens.
    Repeated rows stay, other columns are ignored. Texts up to ``range_bytes``
    are mapped without a shuffle."""
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    kind = rows.schema["key"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = aligner(byte_vocabulary, piece_model)
        block = TaskContext.get().partitionId() << 32
        for part in spans.pieces(batches, "text"):
            found = []
            for units in made.find(part.column("text").fill_null("").to_pylist()):
                counts = made.counts[units]
                row = _NOTHING
                if counts.min() >= 0:
                    pairs, times = made.pairs(units)
                    a, b, groups = counts.sum(axis=0).tolist()
                    row = {
                        "n_a": a, "n_b": b, "n_groups": groups, "n_links": int(times.sum()),
                        "groups": ";".join(map(made.groups.__getitem__, units)), "pairs": pairs, "times": times}
                found.append(row)
            columns = [pa.array([f[c.name] for f in found], c.type) for c in list(_ARROW)[:-1]]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *columns, pa.array([block] * len(found), pa.int64())], ["key", *_ARROW.names])
            block += 1

    short = rows.where(size <= range_bytes).mapInArrow(whole, f"key {kind}, {_FOUND}")
    long_ = rows.withColumn("row", F.monotonically_increasing_id()).where(size > range_bytes)
    return short.unionByName(_align_ranges(long_, byte_vocabulary, piece_model, range_bytes)).withColumnRenamed("key", key)


def byte_ranges(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of about ``size`` bytes as (low, high, from, to): the units that
    reach into a range lie in ``from:to``. A border inside a unit longer than
    a range is left out."""
    byte = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero((byte[1:-1] == 0x20) & (byte[:-2] > 0x20) & (byte[:-2] < 0x7F)) + 1
    starts = np.concatenate([[0], starts, [len(data)]])
    borders = [(0, 0, 0)]
    for border in range(size, len(data), size):
        at = np.searchsorted(starts, border, side="right")
        if starts[at] - starts[at - 1] <= size:
            borders.append((border, int(starts[at - 1]), int(starts[at])))
    borders.append((len(data), len(data), len(data)))
    for (low, first, _), (high, _, last) in zip(borders, borders[1:]):
        yield low, high, first, last


def _align_ranges(rows: DataFrame, byte_vocabulary: str, piece_model: str, range_bytes: int) -> DataFrame:
    """The same for long texts: each range is a row of its own, aligned
    wherever Spark puts it, and up to ``FAN_IN`` neighbours are joined at once
    until one fragment of each text is left."""
    kind = rows.schema["key"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                data = b" " + text.encode()
                for part, (low, high, first, last) in enumerate(byte_ranges(data, range_bytes)):
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(i, 1) for c in ("key", "row")), *(pa.array([v]) for v in (part, low, high, first, data[first:last]))],
                        ["key", "row", "part", "low", "high", "first", "data"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = aligner(byte_vocabulary, piece_model)
        for batch in batches:
            for r in batch.to_pylist():
                text = r["data"].decode()[1:]
                (places,) = made.find([text])
                found, at, inner, same, n_a, n_b = START if r["low"] == 0 else EMPTY, r["first"], [], True, 0, 0
                for place, unit in zip(places, split_units(text)):
                    start, at = at, at + len(unit.encode()) + 1
                    a, b, _ = made.counts[place].tolist()
                    if at <= r["low"] or start >= r["high"]:
                        continue
                    if start >= r["low"]:
                        inner.append(place)  # a unit's links belong to where it begins
                    if a < 0:
                        same = False
                        continue
                    if start >= r["low"] and at <= r["high"]:
                        part = Fragment(([], []), [made.groups[place]], ([], []), True)
                    else:
                        (one,), (two,), _ = made.tokens([unit])
                        sides = made.placed((one, two), start)
                        sides = [[t for t in side if r["low"] < t[0] <= r["high"]] for side in sides]
                        part, (a, b) = fragment(*sides), map(len, sides)
                        if start >= r["low"]:
                            part = joined(START, part)
                    n_a, n_b = n_a + a, n_b + b
                    found = joined(found, part)
                yield _part_row(r["row"], r["part"], same, n_a, n_b, found, *made.pairs(inner))

    def join(table: pa.Table) -> pa.Table:
        parts = sorted(table.to_pylist(), key=lambda r: r["part"])
        found = reduce(joined, [Fragment((r["head_a"], r["head_b"]), r["groups"], (r["tail_a"], r["tail_b"]), r["cut"]) for r in parts])
        pairs, where = np.unique(np.concatenate([np.array(r["pairs"], np.int64) for r in parts]), return_inverse=True)
        times = np.bincount(where, np.concatenate([np.array(r["times"], np.int64) for r in parts]), len(pairs)).astype(np.int64)
        return pa.Table.from_batches([_part_row(
            parts[0]["row"], parts[0]["part"] // FAN_IN, all(r["same"] for r in parts),
            sum(r["n_a"] for r in parts), sum(r["n_b"] for r in parts), found, pairs, times)])

    # Stored, since row numbers may differ when they are computed again.
    ranges = materialize(rows.mapInArrow(cut, f"key {kind}, row long, part long, low long, high long, first long, data binary"))
    found = ranges.drop("key").repartition("row", "part").mapInArrow(align, _PART)
    parts = (ranges.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        found = found.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("node")).applyInArrow(join, _PART)
        parts = -(-parts // FAN_IN)
    same = F.col("same")
    groups = F.array_join("groups", ";")
    links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    done = found.select(
        "row", *[F.when(same, c).otherwise(0).alias(n) for n, c in (
            ("n_a", F.col("n_a")), ("n_b", F.col("n_b")), ("n_groups", F.size(F.split(groups, ";")).cast("long")), ("n_links", links))],
        F.when(same, groups).otherwise("").alias("groups"),
        F.when(same, F.col("pairs")).otherwise(F.array().cast("array<long>")).alias("pairs"),
        F.when(same, F.col("times")).otherwise(F.array().cast("array<int>")).alias("times"), (-1 - F.col("row")).alias("block"))
    return ranges.where("part = 0").select("key", "row").join(done, "row").drop("row")


def _part_row(row: int, part: int, same: bool, n_a: int, n_b: int, found: Fragment, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    values = [
        (row, pa.int64()), (part, pa.int64()), (same, pa.bool_()), (n_a, pa.int64()), (n_b, pa.int64()), (found.cut, pa.bool_()),
        (found.head[0], ints), (found.head[1], ints), (found.groups, pa.list_(pa.string())), (found.tail[0], ints), (found.tail[1], ints),
        (pairs, longs), (times, ints)]
    names = [c.strip().split(" ")[0] for c in _PART.split(",")]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in values], names)


def piece_count(piece_model: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_model).get_piece_size()


def score_links(aligned: DataFrame, pieces: int) -> DataFrame:
    """``aligned`` without ``pairs``, ``times`` and ``block``, with ``n_best``
    (links whose pair is the most frequent of its B id in all rows, ties
    included) and ``count_sum`` (the sum over links of how often their pair is
    linked in all rows). ``pieces`` is the number of ids of B.

    Rows aligned together ask for each pair once, so a pair that stands in
    every text is a row for each block and not for each text."""
    stored = materialize(aligned)
    linked = stored.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("block", "link.pairs", "link.times")
    counts = linked.groupBy("pairs").agg(F.sum("times").alias("count"))
    best = F.max("count").over(Window.partitionBy(F.col("pairs") % pieces))
    counts = counts.withColumn("best", F.col("count") == best)
    asked = linked.select(F.col("block").alias("asking"), "pairs").distinct().join(counts, "pairs")
    kept = [c for c in stored.columns if c not in ("pairs", "times", "block")]

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("pairs")
        count, best = known.column("count").to_numpy(), known.column("best").to_numpy()
        owner = pc.list_parent_indices(rows.column("pairs")).to_numpy()
        at = np.searchsorted(known.column("pairs").to_numpy(), pc.list_flatten(rows.column("pairs")).to_numpy())
        times = pc.list_flatten(rows.column("times")).to_numpy().astype(np.int64)
        n_best, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        np.add.at(n_best, owner, times * best[at])
        np.add.at(total, owner, times * count[at])
        return rows.select(kept).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(total))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.select(*kept).schema)
    return stored.groupBy("block").cogroup(asked.groupBy("asking")).applyInArrow(score, f"{schema}, n_best long, count_sum long")

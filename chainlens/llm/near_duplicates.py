"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Two documents are linked when their sets of word shingles are similar enough;
linked documents form classes. Equal sets are merged first, so copies cost
nothing later. Banded signatures propose candidates, a posterior bound on the
similarity drops hopeless ones after a few batches of hashes, and the rest is
confirmed on full sets.

Of a band that many documents share, not all pairs are tried. One member, the
best connected, first meets the others, and those it links to are one class.
Members that stay outside it are then compared on full sets with everything
their bands lead to, block by block inside a task; of the links found there
one for each class is reported, which is all that joining classes needs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm import spans
from chainlens.operators.graph import connected_components
from chainlens.operators.sizing import materialize

HASHES, BAND = 128, 4  # a pair at 0.8 shares no band once in 20 million
BLOCK_SETS, BLOCK_BYTES = 512, 8 << 20  # compared at once
BATCH = 32  # hashes compared between two looks at the bound


@dataclass(frozen=True)
class Similarity:
    """Documents are linked when ``100 * shared >= percent * union`` over
    their shingles of ``words`` words. ``miss`` is the probability, under a
    uniform prior, at which a candidate is given up before the exact test."""

    words: int = 5
    percent: int = 80
    miss: float = 1e-9


def shingle_hashes(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each lower-cased text and their bounds. A
    text with fewer words has its whole sequence as one shingle."""
    texts = spans.split_words(column, spans.SPACED, lower=True)
    hashes, counts = texts.hashes(), texts.counts()
    keys, at = spans.runs(hashes, texts.first, words)
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.zeros(len(short), np.uint64)
    for size in range(1, words):
        own = np.flatnonzero(counts[short] == size)
        first, part = texts.first[short[own]], np.full(len(own), size, np.uint64)
        for i in range(size):
            part = spans.mix(part * np.uint64(0x9FB21C651E98DF25) + hashes[first + i])
        whole[own] = part
    order = np.argsort(np.concatenate([at, texts.first[short]]), kind="stable")
    sizes = np.where(counts >= words, counts - words + 1, (counts > 0).astype(np.int64))
    return np.concatenate([keys, whole])[order], np.append(0, np.cumsum(sizes))


def _distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text and their bounds."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(bounds)))


_SEEDS = spans.mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash signature of each nonempty text, as rows of 32-bit values."""
    first = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(first), HASHES), np.uint32)
    if len(first):
        for i, seed in enumerate(_SEEDS):
            out[:, i] = np.minimum.reduceat((hashes * seed) >> np.uint64(32), first)
    return out


_SIGNED = "key long, n_shingles long, low long, high long, signature binary"


def _signed(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """Per document the size, a 128-bit fingerprint and the signature of its set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, "text", 1 << 20):
            hashes, bounds = _distinct(*shingle_hashes(part.column("text"), words))
            prints = []
            for salt in (0x2545F4914F6CDD1D, 0xD1342543DE82EF95):
                sums = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(spans.mix(hashes ^ np.uint64(salt)), out=sums[1:])
                prints.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            found = iter(signatures(hashes, bounds))
            signed = [next(found).tobytes() if n else None for n in np.diff(bounds)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(np.diff(bounds)), *map(pa.array, prints), pa.array(signed, pa.binary())],
                ["key", "n_shingles", "low", "high", "signature"])

    return docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text")).mapInArrow(run, _SIGNED)


@lru_cache(maxsize=None)
def least_matches(percent: int, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest equal hashes at which the similarity may
    still reach the limit: with m of n equal, its posterior is Beta(m + 1,
    n - m + 1), whose upper tail is a binomial sum."""
    t, out = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        tail = m = 0
        while True:
            tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            if tail > miss:
                break
            m += 1
        out.append(m)
    return tuple(out)


def _plausible(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs ``a, b`` whose signatures (``sa``, ``sb``) don't rule out a link."""
    least = least_matches(similarity.percent, similarity.miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(n, HASHES) for c in ("sa", "sb"))
            left, equal = np.arange(n), np.zeros(n, np.int64)
            for i, m in enumerate(least):
                part = slice(i * BATCH, (i + 1) * BATCH)
                equal[left] += (a[left, part] == b[left, part]).sum(axis=1)
                left = left[equal[left] >= m]
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(left)) for c in ("a", "b")], ["a", "b"])

    return pairs.select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are linked by their full sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column("xa"), batch.column("xb"))):
                a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep)) for c in ("a", "b")], ["a", "b"])

    one = sets.select(F.col("key").alias("b"), F.col("hashes").alias("xb"))
    two = sets.select(F.col("key").alias("a"), F.col("hashes").alias("xa"))
    return pairs.join(one, "b").join(two, "a").select("a", "b", "xa", "xb").mapInArrow(run, "a long, b long")


def _sets(docs: DataFrame, wanted: DataFrame, key: str, text: str, words: int) -> DataFrame:
    """The sorted shingle hashes of the wanted documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, "text", 1 << 20):
            hashes, bounds = _distinct(*shingle_hashes(part.column("text"), words))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                ["key", "hashes"])

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    return rows.join(wanted, "key", "left_semi").mapInArrow(run, "key long, hashes binary")


def _links(classes: DataFrame, docs: DataFrame, key: str, text: str, similarity: Similarity) -> DataFrame:
    """``a, b``: links that connect the classes of equal sets as all links would."""
    spark = docs.sparkSession
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda i: F.xxhash64(
        i, F.substring(F.col("signature"), i * (4 * BAND) + 1, F.lit(4 * BAND)))))
    bands = classes.select(band.alias("band"), "key")
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(bands.join(shared, "band"))
    # The member that meets most others over all its bands leads first.
    weight = members.groupBy("key").agg(F.sum("n").alias("weight"))
    sets = materialize(_sets(docs, weight, key, text, similarity.words))
    signed = materialize(classes.join(weight, "key").select("key", "signature", "weight"))
    lead = members.join(weight, "key").groupBy("band").agg(
        F.max_by("key", F.struct("weight", -F.col("key"))).alias("leader"))
    met = members.join(lead, "band").where("key != leader")
    pairs = met.select(F.least("key", "leader").alias("a"), F.greatest("key", "leader").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("key").alias(side), F.col("signature").alias(f"s{side}")), side)
    links = materialize(_confirmed(_plausible(pairs, similarity), sets, similarity.percent))

    labelled = materialize(members.select("band", "key").join(_classes(signed, links), "key"))
    mixed = labelled.groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.min("key").alias("least")).where("low != high")
    unsettled = materialize(labelled.join(mixed.select("band", "least"), "band"))
    if unsettled.isEmpty():
        return links
    return links.unionByName(_links_in_blocks(unsettled, sets, similarity.percent))


def _links_in_blocks(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different classes of documents whose bands meet, one at
    least for each document and class that it is linked with.

    ``unsettled`` has ``key, class`` for each band and the band's ``least``
    key. Documents outside the largest class of their group are the queries;
    they meet all blocks of the group."""
    nodes = unsettled.select("key", "class").distinct()
    groups = _classes(nodes, unsettled.select(F.col("key").alias("b"), F.col("least").alias("a")).where("a != b").distinct())
    rows = materialize(nodes.join(groups.select("key", F.col("class").alias("group")), "key").join(sets, "key"))
    sizes = rows.groupBy("group", "class").agg(F.count("*").alias("n"), F.sum(F.length("hashes")).alias("bytes"))
    sizes = sizes.groupBy("group").agg(
        F.max_by("class", F.struct("n", "class")).alias("main"),
        F.ceil(F.greatest(F.sum("n") / BLOCK_SETS, F.sum("bytes") / BLOCK_BYTES)).alias("blocks"))
    placed = rows.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    each = F.collect_list(F.struct("key", "class", "hashes"))
    blocks = placed.groupBy("group", "block").agg(each.alias("sets"))
    queries = placed.where("class != main").groupBy("group", "block").agg(each.alias("queries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, sets in zip(batch.column("queries"), batch.column("sets")):
                found = _linked_sets(queries.as_py(), sets.as_py(), percent)
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    pairs = queries.select("group", "queries").join(blocks.select("group", "sets"), "group")
    return materialize(pairs.select("queries", "sets").mapInArrow(run, "a long, b long"))


def _linked_sets(queries: list[dict], sets: list[dict], percent: int) -> list[tuple[int, int]]:
    """For each query, one linked set of every other class."""
    values = [np.frombuffer(x["hashes"], np.uint64) for x in sets]
    sizes = np.array([len(v) for v in values])
    known, place = np.unique(np.concatenate(values), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))[:-1]
    classes = np.array([x["class"] for x in sets])
    out = []
    for query in queries:
        own = np.frombuffer(query["hashes"], np.uint64)
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        mine = np.zeros(len(known), np.int64)
        mine[at[known[at] == own]] = 1
        shared = np.add.reduceat(mine[place], starts)
        linked = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (classes != query["class"]))
        for i in linked[np.unique(classes[linked], return_index=True)[1]]:
            out.append((min(query["key"], sets[i]["key"]), max(query["key"], sets[i]["key"])))
    return out


def _classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``key, class``: the smallest key that links lead to."""
    found = connected_components(nodes.sparkSession, nodes.select(F.col("key").alias("node")), links.select(
        F.col("b").alias("src"), F.col("a").alias("dst")))
    return found.select(F.col("node").alias("key"), F.col("component").alias("class"))


def near_duplicate_classes(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: Similarity = Similarity()
) -> DataFrame:
    """One row per row of ``docs``: ``key`` (an integer), ``n_shingles``,
    ``component_id`` (the smallest key of its class) and ``kept`` (whether it
    is that key).

    Null and empty texts have no shingles and are linked with nothing, and so
    are rows without a key. Rows that repeat a key are one document in links.
    """
    signed = materialize(_signed(docs, key, text, similarity.words))
    same = ["low", "high", "n_shingles"]  # equal for equal sets
    classes = materialize(signed.where("n_shingles > 0 AND key IS NOT NULL").groupBy(*same).agg(
        F.min("key").alias("first"), F.any_value("signature").alias("signature")))
    distinct = classes.select(F.col("first").alias("key"), "signature")
    links = _links(distinct, docs, key, text, similarity)
    found = classes.select(*same, "first").join(_classes(distinct.select("key").distinct(), links), F.col("first") == F.col("key")).select(*same, "class")
    linked = signed.select("key", *same).join(found, same, "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("class", "key"))
    return linked.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: Similarity = Similarity()
) -> DataFrame:
    """The rows of ``docs``, unchanged, without all but the first document of
    each class. Of rows with equal key and text one stays."""
    gone = near_duplicate_classes(docs, key, text, similarity).where(~F.col("kept")).select(F.col(key).alias("gone")).distinct()
    # The document's own columns are kept together, so that none can clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), docs[key].alias("key"), F.xxhash64(docs[text]).alias("same_text"))
    left = rows.join(gone, F.col("key") == F.col("gone"), "left_anti").dropDuplicates(["key", "same_text"])
    return left.select(*[F.col("doc")[c].alias(c) for c in docs.columns])

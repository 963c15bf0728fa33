"""Token ids in compressed files, read back by block.

Ids are stored in patched frame-of-reference blocks: each block of 256 ids
keeps its minimum, packs the differences at a width that fits most of them,
and lists the high bits of the few that need more. An index of block starts
lets a reader decode any range of ids without the rest."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.llm import spans
from chainlens.llm.tokens import crc32, encoder

BLOCK = 256
FITTING = 0.9  # the share of a block's ids that its width must fit
SHARD_IDS = 4 << 20  # ids in one file row, at least one document
_HEAD = struct.Struct("<4sIQ")  # magic, blocks, ids
_MAGIC = b"PFR1"
_GROUP = 4096


def pack(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as blocks with an index of their starts."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[:n] = ids
    if n:
        padded[n:] = ids[-1]
    rows = padded.reshape(blocks, BLOCK)
    low = rows.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rows - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    width = np.sort(bits, axis=1)[:, int(FITTING * (BLOCK - 1))] if blocks else np.zeros(0, np.uint8)
    over = bits > width[:, None]
    block, place = np.nonzero(over)
    count = over.sum(axis=1).astype(np.uint16)
    high = (rest[block, place].astype(np.uint64) >> width[block].astype(np.uint64)).astype(np.uint32)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.zeros(blocks + 1, np.int64)
    np.cumsum(sizes, out=starts[1:])
    packed = np.zeros(int(starts[-1]), np.uint8)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        for i in range(0, len(own), _GROUP):
            part = own[i : i + _GROUP]
            plane = (rest[part][:, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)
            data = np.packbits(plane.astype(np.uint8).reshape(len(part), -1), axis=1)
            packed[starts[part][:, None] + np.arange(data.shape[1])] = data
    return b"".join([
        _HEAD.pack(_MAGIC, blocks, n), low.astype("<u4").tobytes(), width.tobytes(), count.astype("<u2").tobytes(),
        starts.astype("<i8").tobytes(), packed.tobytes(), place.astype(np.uint8).tobytes(), high.astype("<u4").tobytes()])


def unpack(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first:last`` of a packed run; only their blocks are decoded."""
    magic, blocks, n = _HEAD.unpack_from(payload)
    if magic != _MAGIC:
        raise ValueError("not a packed run of ids")
    at = _HEAD.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    low, width, count = take("<u4", blocks), take("u1", blocks), take("<u2", blocks)
    starts = take("<i8", blocks + 1)
    packed = take("u1", int(starts[-1]))
    place, high = take("u1", int(count.sum())), take("<u4", int(count.sum()))
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    a, b = first // BLOCK, -(-last // BLOCK)
    out = np.zeros((b - a, BLOCK), np.uint32)
    for w in np.unique(width[a:b]):
        own = np.flatnonzero(width[a:b] == w)
        for i in range(0, len(own) if w else 0, _GROUP):
            part = own[i : i + _GROUP]
            data = packed[starts[a + part][:, None] + np.arange(int(w) * (BLOCK // 8))]
            plane = np.unpackbits(data, axis=1).reshape(len(part), BLOCK, w)
            values = np.zeros((len(part), BLOCK), np.uint32)
            for bit in range(w):
                values |= plane[:, :, bit].astype(np.uint32) << np.uint32(bit)
            out[part] = values
    before = np.append(0, np.cumsum(count, dtype=np.int64))
    block = np.repeat(np.arange(b - a), count[a:b])
    span = slice(before[a], before[b])
    out[block, place[span]] |= high[span] << width[a:b][block].astype(np.uint32)
    out += low[a:b][:, None]
    return out.reshape(-1)[first - a * BLOCK : last - a * BLOCK]


_SHARD = "first_key long, part long, n_ids long, keys array<bigint>, lengths array<bigint>, payload binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each and write the ids as
    packed runs in ascending order of ``key`` (an integer; nulls first).

    A null or empty text is just the end id; rows that repeat a key follow
    each other. Documents are range-partitioned by key, and a task writes a
    row for every few million ids, so memory doesn't grow with the input."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, ids, held, part = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            columns = [[keys[0]], [part], [held], [keys], [lengths], [pack(np.concatenate(ids))]]
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["first_key", "part", "n_ids", "keys", "lengths", "payload"])

        for rows in spans.pieces(batches, "text"):
            found, bounds = encoder(vocabulary).encode(rows.column("text"))
            found = np.insert(found, bounds[1:], end_id)
            keys += rows.column("key").to_pylist()
            lengths += (np.diff(bounds) + 1).tolist()
            ids.append(found)
            held += len(found)
            if held >= SHARD_IDS:
                yield shard()
                keys, lengths, ids, held, part = [], [], [], 0, part + 1
        if keys:
            yield shard()

    rows = docs.select(docs[key].cast("long").alias("key"), docs[text].alias("text"))
    ordered = rows.repartitionByRange(F.col("key")).sortWithinPartitions("key")
    ordered.mapInArrow(run, _SHARD).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document in the files: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens`` and the ids' ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, part, _, keys, lengths, payload = (c[row] for c in batch.columns)
                sizes = lengths.values.to_numpy()
                ids, ends = unpack(payload.as_py()), np.cumsum(sizes)
                n = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first.as_py()] * n, pa.int64()), pa.array([part.as_py()] * n, pa.int64()), keys.values,
                     pa.array(ends - sizes), pa.array(sizes),
                     pa.array([crc32(ids[b - s : b]) for b, s in zip(ends.tolist(), sizes.tolist())], pa.int64())],
                    ["first_key", "part", "key", "inner", "n_tokens", "ids_crc32"])

    files = spark.read.schema(_SHARD).parquet(path)
    # One short row for each few million ids.
    before = Window.orderBy("first_key", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("first_key", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    found = files.mapInArrow(
        run, "first_key long, part long, key long, inner long, n_tokens long, ids_crc32 long").alias("d")
    same = F.expr("d.first_key <=> s.first_key AND d.part = s.part")
    return found.join(starts.alias("s"), same).select(
        F.col("key").alias(key), (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")

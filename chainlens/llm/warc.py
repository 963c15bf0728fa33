"""Web archives in seekable Zstandard bundles.

Records are written in groups, each group an independent Zstandard frame; a
seek table of frame sizes ends the bundle, as in the public seekable format.
An index gives each record's frame and its offset inside the frame, so one
record is read by decompressing one frame. A payload that several pages share
is stored once; the other pages refer to it."""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import spans

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 16 << 20  # of payload; a longer page makes a longer bundle
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1  # magic numbers of the seekable format
_BUNDLE = "payload binary, keys array<bigint>, frames array<int>, offsets array<int>"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(key: int, url: str | None, date: str, payload: bytes, size: int, digest: str, original: int | None) -> bytes:
    """A response, or a revisit when ``original`` names another record."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if original is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{original}>"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Headers (those of the HTTP block under ``http:``), payload and end."""
    stop = data.index(b"\r\n\r\n", at)
    headers = dict(x.split(": ", 1) for x in data[at:stop].decode().split("\r\n")[1:])
    end = stop + 4 + int(headers["Content-Length"])
    body = data.index(b"\r\n\r\n", stop + 4, end) + 4
    headers |= {f"http:{k}": v for k, v in (x.split(": ", 1) for x in data[stop + 4 : body - 4].decode().split("\r\n")[1:])}
    return headers, data[body:end], end + 4


def bundle(records: list[bytes]) -> tuple[bytes, list[int], list[int]]:
    """Compressed frames with a seek table; each record's frame and offset."""
    pack = zstandard.ZstdCompressor(level=3)
    out, entries, frames, offsets, held, size = [], [], [], [], [], 0

    def close() -> None:
        data = pack.compress(b"".join(held))
        out.append(data)
        entries.append(struct.pack("<II", len(data), size))

    for record in records:
        if held and size + len(record) > FRAME_BYTES:
            close()
            held, size = [], 0
        frames.append(len(out))
        offsets.append(size)
        held.append(record)
        size += len(record)
    close()
    table = b"".join(entries) + struct.pack("<IBI", len(entries), 0, _SEEKABLE)
    return b"".join([*out, struct.pack("<II", _SKIPPABLE, len(table)), table]), frames, offsets


def frame_starts(data: bytes) -> list[tuple[int, int]]:
    """Start and end of each frame, from the seek table alone."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != _SEEKABLE:
        raise ValueError("no seek table")
    out, at = [], 0
    for size, _ in struct.iter_unpack("<II", data[-9 - 8 * count : -9]):
        out.append((at, at + size))
        at += size
    return out


def read_record(data: bytes, frame: int, offset: int) -> tuple[dict[str, str], bytes]:
    """One record of a bundle; only its frame is decompressed."""
    a, b = frame_starts(data)[frame]
    headers, payload, _ = parse_record(zstandard.ZstdDecompressor().decompress(data[a:b]), offset)
    return headers, payload


def write_archives(
    pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", key: str = "page_id",
    url: str = "url", html: str = "html",
) -> None:
    """Write a record per page. Of pages whose payloads are equal and hold
    ``min_bytes`` or more, the largest ``key`` (an integer) stores it and the
    others refer to it. Null html is an empty payload; rows that repeat the
    storing key each store it."""
    rows = pages.select(
        pages[key].cast("long").alias("key"), pages[url].cast("string").alias("url"),
        F.coalesce(pages[html], F.lit("")).alias("html"),
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    owner = rows.groupBy("digest").agg(F.max("key").alias("owner"))
    joined = rows.join(owner, "digest").withColumn("size", F.octet_length("html"))
    stored = (F.col("key") == F.col("owner")) | (F.col("size") < min_bytes) | F.col("key").isNull()
    ready = joined.select("key", "url", "digest", "size", F.when(~stored, F.col("owner")).alias("original"),
                          F.when(stored, F.col("html")).alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, "html", BUNDLE_BYTES):
            records = [
                warc_record(r["key"], r["url"], date, (r["html"] or "").encode(), r["size"],
                            base64.b32encode(bytes.fromhex(r["digest"])).decode(), r["original"])
                for r in part.to_pylist()]
            data, frames, offsets = bundle(records)
            yield pa.RecordBatch.from_arrays(
                [pa.array([data], pa.binary()), pa.array([part.column("key").to_pylist()], pa.list_(pa.int64())),
                 pa.array([frames], pa.list_(pa.int32())), pa.array([offsets], pa.list_(pa.int32()))],
                ["payload", "keys", "frames", "offsets"])

    ready.mapInArrow(run, _BUNDLE).write.option("compression", "none").parquet(path)


def read_archives(spark: SparkSession, path: str, key: str = "page_id") -> DataFrame:
    """One row per record in the archives: ``key``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and
    ``refers_to``. Stored payloads are checked against their digests."""

    def page(urn: str | None) -> int | None:
        number = urn[len("<urn:page:") : -1] if urn else "None"
        return None if number == "None" else int(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for data in batch.column("payload"):
                data = data.as_py()
                for a, b in frame_starts(data):
                    frame, at, out = unpack.decompress(data[a:b]), 0, []
                    while at < len(frame):
                        headers, payload, at = parse_record(frame, at)
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind, size = headers["WARC-Type"], int(headers["http:Content-Length"])
                        if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
                        out.append((page(headers["WARC-Record-ID"]), size, digest, kind, page(headers.get("WARC-Refers-To"))))
                    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                                     ["key", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return spark.read.schema(_BUNDLE).parquet(path).select("payload").mapInArrow(
        run, "key long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    ).withColumnRenamed("key", key)

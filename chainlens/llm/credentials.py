"""Credential scans that link the parts of one credential.

Assignments of secrets, access identifiers and long hexadecimal strings are
reported wherever they stand. Weaker parts, a bare key-like string or the
address of a service, mean little alone: they are reported only when the
parts that complete them stand within reach in the same text. All work is
done by built-in functions; only the parts found move between tasks, and the
texts when they are redacted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Part:
    """``pattern`` finds candidates; those where ``value`` (a pattern whose
    only group is the secret itself) is shorter than ``min_value`` go."""

    kind: str
    pattern: str
    role: str
    needs: tuple[str, ...] = ()
    value: str | None = None
    min_value: int = 0


_NAME = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
#: In the order in which parts with the same start are listed.
PARTS = (
    Part("assign", _NAME + r"[A-Za-z0-9+/_.=-]+", "secret", value=_NAME + r"([A-Za-z0-9+/_.=-]+)", min_value=12),
    Part("access", r"AKIA[A-Z0-9]{14,}", "identifier"),
    Part("hex", r"[0-9a-f]{16,}", "secret"),
    Part("key", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", ("identifier",)),
    Part("endpoint", r"(?:https?|s3|postgres|mysql|redis|amqp)://[^\s\"'<>]{4,}", "endpoint", ("identifier", "secret")),
)
BASE = ("assign", "access", "hex")
REACH = 1000  # characters between parts of one credential
PIECE = 4096  # characters of a text that are redacted at once


def _found(text: Column, part: Part, order: int) -> Column:
    """Each match, with the length of the text since the one before."""
    pieces = F.arrays_zip(F.split(text, part.pattern, -1), F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0)))
    each = F.transform(pieces, lambda x, i: _element(F.lit(order), i, F.length(x["0"]), x["1"]))
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,match:string>>")
    return F.when(text.rlike(part.pattern), F.filter(each, lambda x: x["match"].isNotNull())).otherwise(none)


def _element(kind: Column, nth: Column, gap: Column, match: Column) -> Column:
    return F.struct(kind.alias("kind"), nth.alias("nth"), gap.alias("gap"), match.alias("match"))


def _linked(docs: DataFrame, text: str, head: Column, keep: dict[str, Column], reach: int) -> DataFrame:
    """One row for each part in a text, with ``kind`` (its place in ``PARTS``),
    ``start``, ``end`` and ``holds`` (whether it is reported), and one for each
    element of ``head``, of kind -1. ``row`` tells texts apart; the first row of
    kind -1 has the columns ``keep``."""
    content = F.coalesce(docs[text].cast("string"), F.lit(""))
    found = F.concat(head, *(_found(content, part, i) for i, part in enumerate(PARTS)))
    rows = docs.select(*(c.alias(n) for n, c in keep.items()), F.monotonically_increasing_id().alias("row"), found.alias("found"))
    rows = rows.select(*keep, "row", F.inline("found"))
    first = (F.col("kind") < 0) & (F.col("nth") == 0)
    rows = rows.withColumns({n: F.when(first, F.col(n)) for n in keep})

    along = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    size = F.when(F.col("kind") >= 0, F.length("match")).otherwise(0)
    rows = rows.withColumn("end", F.sum(F.col("gap") + size).over(along)).withColumn("start", F.col("end") - size)

    role, holds = F.lit(None).cast("string"), F.lit(False)
    for i, part in enumerate(PARTS):
        valid = F.lit(True) if part.value is None else (
            F.length(F.regexp_extract("match", part.value, 1)) >= part.min_value)
        role = F.when((F.col("kind") == i) & valid, F.lit(part.role)).otherwise(role)
    # Parts may be long, so distances run from the end of one to the start of the next.
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)
    roles = sorted({r for part in PARTS for r in part.needs})
    rows = rows.withColumn("role", role).withColumns(
        {f"near_{r}": F.coalesce(F.max(F.when(F.col("role") == r, F.col("end"))).over(before) >= F.col("start") - reach, F.lit(False))
         | F.coalesce(F.min(F.when(F.col("role") == r, F.col("start"))).over(after) <= F.col("end") + reach, F.lit(False)) for r in roles})
    for i, part in enumerate(PARTS):
        complete = F.col("role").isNotNull()
        for r in part.needs:
            complete = complete & F.col(f"near_{r}")
        holds = F.when(F.col("kind") == i, complete).otherwise(holds)
    return rows.withColumn("holds", holds)


def _is_kind(i: int):
    return lambda x: x["kind"] == i


def _names() -> Column:
    return F.array(*(F.lit(p.kind) for p in PARTS))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(_names(), x["kind"]), x["start"], x["end"])), ",")


def credential_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """One row per row of ``docs``: ``key``, counts of the parts that are
    reported wherever they stand, the SHA-256 of their list, and ``spans``,
    the list of all reported parts as ``kind:start:end`` in characters.

    Null text is empty and has no parts; rows that repeat a key stay apart.
    ``docs`` should be read from files: rows are told apart by their place."""
    head = F.array(_element(F.lit(-1), F.lit(0), F.lit(0), F.lit(None).cast("string")))
    span = F.when(F.col("holds"), F.struct(F.col("start").cast("int").alias("start"), "kind", F.col("end").cast("int").alias("end")))
    found = _linked(docs, text, head, {"keep": docs[key]}, reach).groupBy("row").agg(
        F.max("keep").alias("keep"), F.sort_array(F.collect_list(span)).alias("spans"))
    base = F.filter("spans", lambda x: x["kind"] < len(BASE))
    counts = [F.size(F.filter("spans", _is_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE)]
    return found.select(F.col("keep").alias(key), *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def redact_credentials(
    docs: DataFrame, text: str = "text", length: str | None = None, mark: str = "[removed]", reach: int = REACH
) -> DataFrame:
    """``docs`` with every reported part replaced by ``mark``. The column
    ``length``, if named, follows the new text; null text stays null.

    A text travels in pieces of ``PIECE`` characters, each with the parts that
    reach into it, so the work grows with the text and its parts and not with
    their product."""
    content = F.coalesce(docs[text].cast("string"), F.lit(""))
    cut = F.regexp_extract_all(content, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    head = F.transform(F.when(content == "", F.array(F.lit(""))).otherwise(cut), lambda c, i: _element(F.lit(-1), i, F.lit(0), c))
    others = [docs[c].alias(c) for c in docs.columns if c != text]
    keep = {"keep": F.struct(docs[text].isNull().alias("empty"), F.struct(*others, F.lit(0).alias("")).alias("others"))}
    rows = _linked(docs, text, head, keep, reach).where("holds OR kind < 0")

    last = F.floor((F.greatest("end", F.col("start") + 1) - 1) / PIECE)
    pieces = F.when(F.col("kind") < 0, F.array(F.col("nth").cast("long"))).otherwise(F.sequence(F.floor(F.col("start") / PIECE), last))
    rows = rows.select("row", "keep", "kind", "match", "start", "end", F.explode(pieces).alias("piece"))
    low = F.col("piece") * PIECE
    span = F.struct((F.col("start") - low).cast("int").alias("start"), (F.col("end") - low).cast("int").alias("end"))
    cleaned = rows.groupBy("row", "piece").agg(
        F.first("keep", ignorenulls=True).alias("keep"), F.max(F.when(F.col("kind") < 0, F.col("match"))).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("kind") >= 0, span))).alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        fresh = F.concat(acc["done"], F.substring(F.col("text"), acc["at"] + 1, x["start"] - acc["at"]), F.lit(mark))
        # A part that began in an earlier piece has its mark there.
        return F.struct(F.when(x["start"] >= acc["at"], fresh).otherwise(acc["done"]).alias("done"),
                        F.greatest(acc["at"], x["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    clean = F.aggregate("spans", begin, step, lambda acc: F.concat(acc["done"], F.substring(F.col("text"), acc["at"] + 1, F.length("text"))))
    texts = cleaned.groupBy("row").agg(
        F.first("keep", ignorenulls=True).alias("keep"), F.max(F.size("spans") > 0).alias("changed"),
        F.sort_array(F.collect_list(F.struct("piece", clean.alias("text")))).alias("pieces"))
    whole = F.array_join(F.transform("pieces", lambda p: p["text"]), "")
    texts = texts.select("keep", "changed", F.when(~F.col("keep.empty"), whole).alias("clean"))
    out = []
    for c in docs.columns:
        column = F.col("clean") if c == text else F.col("keep")["others"][c]
        if c == length:
            column = F.when(F.col("changed"), F.length("clean").cast(docs.schema[c].dataType)).otherwise(column)
        out.append(column.alias(c))
    return texts.select(*out)

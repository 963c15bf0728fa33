"""Quality rules on repetition.

A text fails when it has few words, or when much of it is made of repeated
word runs or repeated lines. Rolling hashes of several run lengths give, for
each length, the share of the text's word characters inside runs that occur
twice or more; a second share counts the characters of repeated lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlens.llm import spans

_NEWLINE = 10
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


@dataclass(frozen=True)
class RepetitionLimits:
    """A text is rejected below ``min_words`` words, when more than
    ``max_repeat_percent`` of its words lie in repeated runs of
    ``repeat_run`` words, when repeated runs of any length in ``run_shares``
    hold a larger share of its characters than given there, or when repeated
    lines hold more than ``line_share``."""

    min_words: int = 20
    repeat_run: int = 8
    max_repeat_percent: int = 30
    run_shares: tuple[tuple[int, float], ...] = ((5, 0.34), (10, 0.30))
    line_share: float = 0.30


def repeated(keys: np.ndarray, later_only: bool = False) -> np.ndarray:
    """Marks values that occur twice or more (or all but their first)."""
    out = np.zeros(len(keys), bool)
    if len(keys) < 2:
        return out
    order = np.argsort(keys, kind="stable" if later_only else None)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def _lines(texts: spans.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the lines that hold a word."""
    breaks = np.flatnonzero(texts.data == _NEWLINE)
    start = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = np.where(texts.data[end - 1] == _NEWLINE, end - 1, end)
    worded = np.searchsorted(texts.start, start) < np.searchsorted(texts.start, end)
    start, end = start[worded], end[worded]
    return start, end, np.searchsorted(texts.bounds, start, side="right") - 1


def measure(column: pa.Array, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    texts = spans.split_words(column, spans.SPACED)
    n, total = len(texts), len(texts.start)
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=chars[1:])
    word_chars = chars[texts.end] - chars[texts.start]
    salt = spans.mix(np.arange(1, n + 1, dtype=np.uint64))
    words = texts.hashes() ^ salt[texts.owner()]  # equal only within one text
    out = {"n_words": texts.counts(), "word_chars": spans.per_text(word_chars, texts.first)}
    symbols = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(_SYMBOLS[texts.data], out=symbols[1:])
    out["n_symbols"] = symbols[texts.bounds[1:]] - symbols[texts.bounds[:-1]]

    start, end, owner = _lines(texts)
    again = repeated(texts.hashes(start, end) ^ salt[owner], later_only=True)
    out["n_dup_lines"] = np.bincount(owner[again], minlength=n)
    size = np.maximum(out["word_chars"], 1)
    in_lines = np.bincount(owner[again], (chars[end] - chars[start])[again], minlength=n)
    out["dup_line_share"] = np.minimum(in_lines / size, 1.0)

    shares = dict(limits.run_shares)
    worst = np.zeros(n)
    rejected = out["dup_line_share"] > limits.line_share
    for length in sorted({limits.repeat_run, *shares}):
        keys, at = spans.runs(words, texts.first, length)
        inside = spans.covered(at[repeated(keys)], length, total)
        if length == limits.repeat_run:
            out["n_repeat_words"] = spans.per_text(inside, texts.first)
        if length in shares:
            share = spans.per_text(np.where(inside, word_chars, 0), texts.first) / size
            worst = np.maximum(worst, share)
            rejected |= share > shares[length]
    out["dup_run_share"] = worst
    out["base_failed"] = (out["n_words"] < limits.min_words) | (
        100 * out["n_repeat_words"] > limits.max_repeat_percent * out["n_words"])
    out["kept"] = ~(out["base_failed"] | rejected)
    return out


_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_run_share double, dup_line_share double"
)


def repetition_measures(
    docs: DataFrame, key: str = "doc_id", text: str = "text", limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """One row per row of ``docs``: ``key``, its counts and its verdict.

    Null and empty texts have no words and fail; repeated rows are measured
    each on their own; other columns are ignored. A map over the rows, with
    no shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.strip().split(" ")[0] for c in _MEASURES.split(",")]
        for part in spans.pieces(batches, "text"):
            found = measure(part.column("text"), limits)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *(pa.array(found[c]) for c in names)], ["key", *names])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, {_MEASURES}").withColumnRenamed("key", key)


def keep_unrepetitive(docs: DataFrame, text: str = "text", limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes the rules."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, text):
            yield part.filter(pa.array(measure(part.column(text), limits)["kept"]))

    return docs.mapInArrow(run, docs.schema)

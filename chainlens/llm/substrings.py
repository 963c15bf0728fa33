"""Removal of long word runs that an earlier document already holds.

Texts are recompressed: each round names pairs of neighbouring symbols, and
maximal runs of one word get names of their own. A name is a hash of what it
stands for, so equal passages get equal names in every task, and whether a
symbol appears depends only on few words around it. Each window of words
therefore has a symbol, the highest that its own words determine, that it
shares with every equal window anywhere.

Two exchanges follow. The first finds the symbols that several documents
share; texts without any are done. The second compares the windows under
shared symbols and so verifies the repeats. What a task already knows to be
repeated is settled there, so a passage that many documents share sends one
row from each part of the input, not one from each document. The symbol of a
whole text finds exact copies, whose windows need no second look."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.llm import spans

WINDOW = 13
ROUNDS = 4
TOGETHER = 4 << 20  # bytes of text among which repeats are settled at once
U64 = np.uint64
_NOWHERE = -(1 << 40)  # context beyond a text's edge
_TAG_SHIFT = 40  # positions carry a tag of their text above this bit
_WHOLE = -1  # the length of a row that speaks for a whole text
_FOUND = "name long, key long, place long, length int, known boolean"


def _note(best: dict[int, np.ndarray], level: int, names: np.ndarray, low: np.ndarray, high: np.ndarray, window: int) -> None:
    """Offers symbols to the stretch of words that determines each."""
    size = high - low + 1
    rank = (names >> U64(4)) | (U64(level) << U64(60))
    for n in range(1, window + 1):
        own = np.flatnonzero((size == n) & (low >= 0))
        if len(own):
            np.maximum.at(best[n], low[own], rank[own])


def window_symbols(words: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """For each word, the highest symbol determined by the ``window`` words
    from there on (meaningless where the text ends before)."""
    n = len(words)
    best = {size: np.zeros(n, U64) for size in range(1, window + 1)}
    names, text = words, np.repeat(np.arange(len(first) - 1), np.diff(first))
    low = np.arange(n)
    high = low.copy()
    best[1] = names >> U64(4)

    joined = np.append((names[1:] == names[:-1]) & (text[1:] == text[:-1]), False) if n else np.zeros(0, bool)
    begins = np.flatnonzero(joined & ~np.append(False, joined[:-1]))
    if len(begins):  # maximal runs of one word, known with the words on both sides
        stops = np.flatnonzero(~joined)
        ends = stops[np.searchsorted(stops, begins)]
        inner = (begins > first[text[begins]]) & (ends + 1 < first[text[begins] + 1])
        a, b = begins[inner], ends[inner]
        _note(best, 1, spans.mix(names[a] + (b - a).astype(U64)), a - 1, b + 1, window)

    for level in range(1, ROUNDS + 1):
        if len(names) < 2:
            break
        right = (names >> U64(level)) & U64(1) == 1  # whether a symbol joins the one before it, or the one after
        near = text[1:] == text[:-1]
        pair = np.flatnonzero(near & ~right[:-1] & right[1:])
        # A symbol that stays depends on the neighbour it might have joined.
        other = np.arange(len(names)) + np.where(right, -1, 1)
        inside = (other >= 0) & (other < len(names))
        other = np.where(inside, other, 0)
        inside &= text[other] == text
        new_low = np.where(inside, np.minimum(low, low[other]), _NOWHERE)
        new_high = np.where(inside, np.maximum(high, high[other]), high)
        merged = spans.mix(names[pair] * U64(0xD6E8FEB86659FD93) + names[pair + 1])
        _note(best, level + 1, merged, new_low[pair], new_high[pair], window)
        names = names.copy()
        names[pair] = merged
        stay = np.ones(len(names), bool)
        stay[pair + 1] = False
        names, text, low, high = names[stay], text[stay], new_low[stay], new_high[stay]

    top = best[1]
    for size in range(2, window + 1):  # stretches that hold what shorter ones determine
        wider = np.maximum(best[size], top)
        wider[:-1] = np.maximum(wider[:-1], top[1:])
        top = wider
    return top


def _texts(column: pa.Array) -> tuple[spans.Texts, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their hashes, the symbol of each whole text, and a tag made of
    it that keeps apart the positions of different texts with one key."""
    texts = spans.split_words(column, spans.SPACED)
    words = texts.hashes()
    sums = np.append(U64(0), np.cumsum(spans.mix(words + np.arange(len(words)).astype(U64) - np.repeat(
        texts.first[:-1], texts.counts()).astype(U64)), dtype=U64))
    whole = spans.mix(sums[texts.first[1:]] - sums[texts.first[:-1]])
    return texts, words, whole, (whole >> U64(_TAG_SHIFT + 1)).astype(np.int64) << _TAG_SHIFT


def _keys(column: pa.Array) -> np.ndarray:
    return column.fill_null(0).to_numpy(zero_copy_only=False)


def _batch(names: np.ndarray, keys: np.ndarray, places: np.ndarray, lengths: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
    lengths = lengths.astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), *map(pa.array, (keys, places, lengths, known))],
                                      ["name", "key", "place", "length", "known"])


def _stretches(start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the groups that ``start`` opens."""
    at = np.flatnonzero(start)
    return at, np.diff(np.append(at, len(start)))


def _by_name(names: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows in order of name and key; for each, the name's least key and
    whether several keys share the name."""
    order = np.lexsort((keys, names))
    at, size = _stretches(np.append(True, names[order][1:] != names[order][:-1])) if len(order) else (order, order)
    least, most = keys[order][at], keys[order][at + size - 1] if len(at) else keys[:0]
    return order, np.repeat(least, size), np.repeat(least != most, size)


def _symbol_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The shared-symbol candidates: stretches of windows with one symbol."""
    for part in spans.pieces(batches, "text", TOGETHER):
        part = part.filter(part.column("key").is_valid())
        texts, words, whole, tags = _texts(part.column("text"))
        if len(words) < window:
            continue
        long = np.flatnonzero(texts.counts() >= window)
        keys = _keys(part.column("key"))[long]
        order, least, _ = _by_name(whole[long], keys)
        long, keys = long[order], keys[order]
        copies = keys > least
        names = np.where(copies, spans.mix(whole[long] + keys.astype(U64)), whole[long])
        yield _batch(names, keys, tags[long], np.full(len(long), _WHOLE), copies)
        top = window_symbols(words, texts.first, window)
        owner = texts.owner()
        at = np.flatnonzero(texts.first[owner + 1] - np.arange(len(words)) >= window)
        if not len(at):
            continue
        fresh = np.append(True, (top[at][1:] != top[at][:-1]) | (owner[at][1:] != owner[at][:-1]))
        first, length = _stretches(fresh)
        at = at[first]
        names, owner = top[at], owner[at]
        keys = _keys(part.column("key"))[owner]
        places = (at - texts.first[owner]) + tags[owner]
        order, _, shared = _by_name(names, keys)
        names, keys, places, length = names[order], keys[order], places[order], length[order]
        # One row speaks for a name that several texts here share.
        spoken = shared & np.append(False, names[1:] == names[:-1])
        names = np.where(spoken, spans.mix(names + places.astype(U64)), names)
        back = np.argsort(order)  # neighbours with one key and tag compress well
        yield _batch(names[back], keys[back], places[back], length[back], shared[back])


def _inside(column: pa.Array, texts: spans.Texts, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words where stretches of the texts' (place, length) lists lie, and
    the texts that a list names as a whole."""
    step = np.zeros(len(texts.start) + 1, np.int64)
    owner = np.repeat(np.arange(len(column)), pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False))
    flat = column.flatten()
    place, length = (np.asarray(flat.field(i)) for i in (0, 1))
    own = (place >> _TAG_SHIFT) == (tags[owner] >> _TAG_SHIFT)
    whole = np.zeros(len(texts), bool)
    whole[owner[own & (length == _WHOLE)]] = True
    own &= length != _WHOLE
    begin = texts.first[owner[own]] + (place[own] & ((1 << _TAG_SHIFT) - 1))
    np.add.at(step, begin, 1)
    np.add.at(step, begin + length[own], -1)
    return np.cumsum(step[:-1]) > 0, whole


def _window_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The windows under shared symbols. Those that a text here with a
    smaller key holds too are known to be repeats."""
    for part in spans.pieces(batches, "text", TOGETHER):
        texts, words, _, tags = _texts(part.column("text"))
        marked, copied = _inside(part.column("places"), texts, tags)
        names, at = spans.runs(words, texts.first, window)
        owner = np.searchsorted(texts.first, at, side="right") - 1
        chosen = marked[at] | copied[owner]
        names, at, owner = names[chosen], at[chosen], owner[chosen]
        keys = _keys(part.column("key"))[owner]
        places = (at - texts.first[owner]) + tags[owner]
        order, least, _ = _by_name(names, keys)
        later = copied[owner]
        later[order] |= keys[order] > least
        # Windows that a text repeats share the answer to the first of them.
        open_ = np.flatnonzero(~later)
        open_ = open_[np.sort(np.unique(_within(names, owner)[open_], return_index=True)[1])]
        yield _batch(names[open_], keys[open_], places[open_], np.ones(len(open_)), np.zeros(len(open_), bool))
        if later.any():
            at, keys, places, owner = at[later], keys[later], places[later], owner[later]
            first, length = _stretches(np.append(True, (np.diff(at) != 1) | (np.diff(owner) != 0)))
            keys, places = keys[first], places[first]
            yield _batch(spans.mix(keys.astype(U64) * U64(31) + places.astype(U64)), keys, places, length, np.ones(len(first), bool))


def _within(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Names that are equal only within one text."""
    return names ^ spans.mix(owner.astype(U64) + U64(1))


def _repeated_words(column: pa.Array, texts: spans.Texts, words: np.ndarray, tags: np.ndarray, window: int) -> np.ndarray:
    """Marks the words inside the listed windows and all equal to them."""
    marked, _ = _inside(column, texts, tags)
    touched = spans.per_text(marked, texts.first) > 0
    names, at = spans.runs(words, texts.first, window)
    owner = np.searchsorted(texts.first, at, side="right") - 1
    own = touched[owner]
    names, at = _within(names[own], owner[own]), at[own]
    return spans.covered(at[np.isin(names, names[marked[at]])], window, len(words))


def _kept(texts: spans.Texts, gone: np.ndarray) -> list[bytes]:
    """The words that stay, joined by single spaces, for each text."""
    kept = np.flatnonzero(~gone)
    owner = np.searchsorted(texts.first, kept, side="right") - 1
    last = np.append(owner[1:] != owner[:-1], True) if len(kept) else np.zeros(0, bool)
    data = np.append(texts.data, np.uint8(0))
    step = np.zeros(len(data) + 1, np.int8)
    np.add.at(step, texts.start[kept], 1)
    between = texts.end[kept[~last]]
    np.add.at(step, texts.end[kept], -1)
    chosen = np.cumsum(step[:-1], dtype=np.int8) > 0
    chosen[between] = True
    data[between] = 0x20
    bounds = np.append(0, np.cumsum(chosen))[texts.bounds]
    out = data[chosen].tobytes()
    return [out[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def remove_repeated_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``key`` (an integer), ``n_words``,
    ``n_removed``, the SHA-256 of the words that stay (joined by single
    spaces) and, if asked for, these words as ``kept_text``.

    A word goes when it lies in ``window`` consecutive words that also stand
    in a document with a smaller key, as the texts came in. Null and empty
    texts have no words; texts without a key neither lose words nor make
    others lose them; rows that repeat a key don't make each other lose any."""
    every = docs.select(docs[key].cast("long").alias("key"), docs[text].cast("string").alias("text"))
    rows = every.where("key IS NOT NULL")  # said here, so that both joins below share one exchange of the texts
    same = Window.partitionBy("name")

    def places(found: DataFrame, repeated: Column) -> DataFrame:
        return found.where(F.col("known") | repeated).groupBy("key").agg(F.collect_list(F.struct("place", "length")).alias("places"))

    symbols = rows.mapInArrow(lambda b: _symbol_rows(b, window), _FOUND)
    symbols = symbols.withColumns({"least": F.min("key").over(same), "most": F.max("key").over(same)})
    copied = F.col("key") > F.col("least")
    shared = places(symbols, F.when(F.col("length") == _WHOLE, copied).otherwise(F.col("least") != F.col("most")))
    windows = rows.join(shared, "key").select("key", "text", "places").mapInArrow(lambda b: _window_rows(b, window), _FOUND)
    repeats = places(windows.withColumn("least", F.min("key").over(same)), copied)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, "text", TOGETHER):
            texts, words, _, tags = _texts(part.column("text"))
            gone = _repeated_words(part.column("places"), texts, words, tags, window)
            kept = _kept(texts, gone)
            columns = {"key": part.column("key"), "n_words": pa.array(texts.counts()), "n_removed": pa.array(spans.per_text(gone, texts.first)),
                       "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())}
            if keep_text:
                columns["kept_text"] = pa.array([k.decode() for k in kept], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    kind = "key long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    judged = rows.join(repeats, "key", "left").select("key", "text", "places").mapInArrow(finish, kind)
    others = every.where("key IS NULL").withColumn("places", F.lit(None).cast("array<struct<place:bigint,length:int>>"))
    return judged.unionByName(others.mapInArrow(finish, kind)).withColumnRenamed("key", key)

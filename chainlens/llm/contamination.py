"""Benchmark decontamination with a generalised suffix automaton.

The automaton of the normalised test items follows a text word by word and
knows, at each word, the longest run ending there that also occurs in an
item. Runs of ``run_words`` words, or whole items that are shorter, count as
occurrences. A text is contaminated when occurrences cover enough of it.
Full runs are removed from every text, whole shorter items only from
contaminated ones, for short items also occur by chance.

Texts meet the automaton only where consecutive words also stand together in
some item; elsewhere no run of two words can match."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm import spans

#: Item text (bytes) that one automaton holds; more items get further ones.
AUTOMATON_BYTES = 16 << 20
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class ContaminationLimits:
    """An occurrence is a shared run of ``run_words`` words (or a whole
    shorter item); a text is contaminated when occurrences hold at least
    ``1 / min_part`` of its words."""

    run_words: int = 13
    min_part: int = 20


class ItemAutomaton:
    """Suffix automaton over the word ids of test items."""

    def __init__(self, items: list[tuple[object, str | None]], run_words: int):
        self.run = run_words
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = spans.split_words(pa.array([t for _, t in items], pa.string()), spans.ALNUM, lower=True)
        hashes = texts.hashes()
        self.words, ids = np.unique(hashes, return_inverse=True)
        pairs = spans.runs(hashes, texts.first, 2)[0]
        self.pairs = np.unique(pairs)
        self.known = _Filter(self.words), _Filter(self.pairs)
        rows = [ids[a:b].tolist() for a, b in zip(texts.first, texts.first[1:])]
        for row in rows:
            last = 0
            for word in row:
                last = self._extend(last, word)
        self.items: dict[int, set] = {}  # state of a full run -> items with it
        self.short: dict[int, dict[int, set]] = {}  # state -> length -> whole short items
        for (item, _), row in zip(items, rows):
            if 0 < len(row) < run_words:
                state = 0
                for word in row:
                    state = self.next[state][word]
                self.short.setdefault(state, {}).setdefault(len(row), set()).add(item)
            else:
                for _, state, length in self.follow(row):
                    if length >= run_words:
                        self.items.setdefault(self._run_state(state), set()).add(item)
        self.shortest = min([run_words, *(len(r) for r in rows if r)])

    def _new(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the strings of ``target`` up to ``state`` + ``word`` their own state."""
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, word, target)
        return new

    def _run_state(self, state: int) -> int:
        """The state that holds the last ``run`` words of this one's strings."""
        while self.length[self.link[state]] >= self.run:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Position, state and longest match after each word."""
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield i, state, length

    def occurrences(self, words: list[int]) -> Iterator[tuple[int, int, set]]:
        """Start, end and items of each occurrence."""
        for i, state, length in self.follow(words):
            if length >= self.run:
                yield i + 1 - self.run, i + 1, self.items.get(self._run_state(state), set())
            while self.short and state > 0:
                for size, items in self.short.get(state, {}).items():
                    if size <= length:
                        yield i + 1 - size, i + 1, items
                state = self.link[state]

    def scan(self, texts: spans.Texts, hit: np.ndarray, items: list[set]) -> None:
        """Marks the words of ``texts`` inside occurrences in ``hit`` (2 in
        full runs, 1 in shorter items only), and adds the items that occur to
        each text's set."""
        hashes = texts.hashes()
        inside = self.known[0].has(hashes)
        keys, at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        if inside.any():
            keys, at = spans.runs(hashes, texts.first, 2)
            both = inside[at] & inside[at + 1]
            keys, at = keys[both], at[both]
        joined = np.zeros(len(hashes) + 1, bool)  # word stands with the next one as in an item
        joined[at[self.known[1].has(keys)]] = True
        if self.shortest == 1:
            begin = np.flatnonzero(inside & ~np.append(False, joined[:-2])) if len(hashes) else at
        else:
            begin = np.flatnonzero(joined[:-1] & ~np.append(False, joined[:-2])) if len(hashes) else at
        stops = np.flatnonzero(~joined)
        end = stops[np.searchsorted(stops, begin)] + 1
        long = end - begin >= self.shortest
        for a, b in zip(begin[long].tolist(), end[long].tolist()):
            owner = int(np.searchsorted(texts.first, a, side="right")) - 1
            words = np.searchsorted(self.words, hashes[a:b]).tolist()
            for x, y, found in self.occurrences(words):
                inner = hit[a + x : a + y]
                np.maximum(inner, 2 if y - x >= self.run else 1, out=inner)
                items[owner] |= found


class _Filter:
    """Membership in a sorted set of hashes, by a bit table first."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.mask = np.uint64((1 << max(16, (8 * len(values)).bit_length())) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)
        self.table[values & self.mask] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        out = self.table[hashes & self.mask]
        at = np.flatnonzero(out)
        if len(at):
            place = np.minimum(np.searchsorted(self.values, hashes[at]), len(self.values) - 1)
            out[at] = self.values[place] == hashes[at]
        return out


def _automata(items: DataFrame, item_key: str, text: str, run_words: int) -> list:
    """Broadcast automata over the items, each of bounded size."""
    sc = items.sparkSession.sparkContext
    rows = items.select(F.col(item_key).alias("item"), F.col(text).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // AUTOMATON_BYTES) + 1
    out = []
    for i in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i) if blocks > 1 else rows
        out.append(sc.broadcast(ItemAutomaton([(r.item, r.text) for r in part.toLocalIterator()], run_words)))
    return out


def _scan(column: pa.Array, automata: list, limits: ContaminationLimits):
    """The words of the texts, for each text the number inside occurrences,
    the items and whether it is contaminated, and which words to remove."""
    texts = spans.split_words(column, spans.ALNUM, lower=True)
    hit, items = np.zeros(len(texts.start), np.int8), [set() for _ in range(len(texts))]
    for automaton in automata:
        automaton.value.scan(texts, hit, items)
    hits = spans.per_text(hit > 0, texts.first)
    bad = (hits > 0) & (limits.min_part * hits >= texts.counts())
    return texts, hits, items, bad, (hit == 2) | ((hit > 0) & np.repeat(bad, texts.counts()))


def _without(column: pa.Array, texts: spans.Texts, gone: np.ndarray) -> tuple[list[list[dict]], pa.Array, pa.Array]:
    """The spans of neighbouring words in ``gone``, in characters of their
    text, the texts without them, and which texts that changes."""
    removed, clean = [[] for _ in range(len(texts))], []
    changed = spans.per_text(gone, texts.first) > 0
    for i in np.flatnonzero(changed).tolist():
        a, b = texts.first[i], texts.first[i + 1]
        edges = a + np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]])))
        raw, kept, at, chars = column[i].as_py().encode(), [], 0, 0
        for x, y in zip((texts.start[edges[::2]] - texts.bounds[i]).tolist(), (texts.end[edges[1::2] - 1] - texts.bounds[i]).tolist()):
            kept.append(raw[at:x].decode())
            start = chars + len(kept[-1])
            chars, at = start + len(raw[x:y].decode()), y
            removed[i].append({"start": start, "end": chars})
        clean.append("".join(kept) + raw[at:].decode())
    mask = pa.array(changed)
    return removed, pc.replace_with_mask(column, mask, pa.array(clean, column.type)), mask


def contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
    item_text: str = "text", limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """One row per row of ``docs``: its words, the words inside occurrences,
    the number of items that occur, the SHA-256 of their keys (sorted as
    strings, joined by commas), whether it is contaminated, the ``removed``
    spans (start and end in characters) and ``clean_text``, the text without
    them.

    Null and empty texts have no words and are clean, null items are left
    out, a repeated item counts once per key, repeated documents are judged
    each on their own. A map over the documents: only the items, in automata
    of bounded size, travel to the workers."""
    automata = _automata(items, item_key, item_text, limits.run_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, "text"):
            texts, hits, found, bad, gone = _scan(part.column("text"), automata, limits)
            removed, clean, _ = _without(part.column("text"), texts, gone)
            digests = [hashlib.sha256(",".join(sorted(map(str, f))).encode()).hexdigest() for f in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(texts.counts()), pa.array(hits), pa.array([len(f) for f in found], pa.int64()),
                 pa.array(digests, pa.string()), pa.array(bad), pa.array(removed, _SPANS), clean],
                ["key", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "removed", "clean_text"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"key {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
        "removed array<struct<start: int, end: int>>, clean_text string"
    ).withColumnRenamed("key", key)


def remove_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", length: str | None = None, item_key: str = "item_id",
    item_text: str = "text", limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """``docs`` without the passages that ``contamination`` lists as removed.
    The column ``length``, if named, follows the new text. Rows without such
    passages stay as they are; those of which no word is left go."""
    automata = _automata(items, item_key, item_text, limits.run_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, text):
            column = part.column(text)
            texts, _, _, _, gone = _scan(column, automata, limits)
            _, clean, changed = _without(column, texts, gone)
            new = {text: clean}
            if length is not None:
                old = part.column(length)
                new[length] = pc.if_else(changed, pc.utf8_length(clean).cast(old.type), old)
            left = texts.counts() - spans.per_text(gone, texts.first)
            part = pa.RecordBatch.from_arrays([new.get(name, part.column(name)) for name in part.schema.names], schema=part.schema)
            yield part.filter(pa.array((left > 0) | (texts.counts() == 0)))

    return docs.mapInArrow(run, docs.schema)

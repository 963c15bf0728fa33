"""Byte-pair encoding by a segment tree, for vocabularies with word ends.

A word starts as one symbol for each byte. The leaves of a segment tree hold
the rank of each pair of neighbours, and every node the lowest rank below it
and its place, so the root names the leftmost pair of the lowest rank. Merging
it changes at most three leaves, each in logarithmic time, until no pair of the
vocabulary is left. A word of a million letters thus takes seconds; words met
before are looked up."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from chainlens.llm import spans

MAX_RUNS = 600_000  # kept by a worker; beyond them it starts anew
LONG_WORD = 1 << 9  # bytes from which a word is merged alone
MAX_SYMBOLS = 1 << 18  # merged at once, or one longer word
MAX_IDS = 500_000  # decoded at once
_NONE = 1 << 60  # no pair: no key of a pair is as high
_GONE = (1 << 31) - 1  # no symbol


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Merges:
    """The merges of a vocabulary, in rank order: symbols ``left[r]`` and
    ``right[r]`` become ``result[r]``."""

    def __init__(self, left: list[int], right: list[int], result: list[int]):
        pairs = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.result = np.array(result, np.int64)
        self.table: dict[int, int] | None = None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``_NONE``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], _NONE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """The symbols of some words after all merges. Each row is a word,
        filled up with ``_GONE`` to a power of two; so are merged places."""
        count, size = symbols.shape
        symbols = np.concatenate([symbols, np.full((count, 1), _GONE)], axis=1)
        place = np.arange(size)
        # Row by row a segment tree: node k has the children 2k and 2k + 1,
        # the leaves follow node size - 1. A key is rank * size + place, so the
        # lowest is the leftmost pair of the lowest rank.
        tree = np.full((count, 2 * size), _NONE)
        tree[:, size:] = self._keys(symbols[:, :-1], symbols[:, 1:], place, size)
        low = size
        while low > 1:
            low //= 2
            tree[:, low : 2 * low] = np.minimum(tree[:, 2 * low : 4 * low : 2], tree[:, 2 * low + 1 : 4 * low : 2])
        after = np.tile(np.append(place + 1, size), (count, 1))
        before = np.tile(np.append(place - 1, size - 1), (count, 1))
        row = np.arange(count)
        while True:
            root = tree[row, 1]
            row, root = row[root < _NONE], root[root < _NONE]
            if not len(row):
                return symbols[:, :-1]
            at = root % size
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            new = self.result[root // size]
            symbols[row, at], symbols[row, gone] = new, _GONE
            after[row, at], before[row, right] = right, at
            tree[row, size + gone] = _NONE
            tree[row, size + at] = self._keys(new, symbols[row, right], at, size)
            inner = np.flatnonzero(left >= 0)
            tree[row[inner], size + left[inner]] = self._keys(symbols[row[inner], left[inner]], new[inner], left[inner], size)
            node = size + np.stack([gone, at, np.where(left >= 0, left, at)])
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def apply_long(self, symbols: list[int]) -> list[int]:
        """The same for one long word, whose merges come one at a time."""
        if self.table is None:
            ranks = self.order.tolist()
            self.table = dict(zip(self.pairs.tolist(), ranks))
        n, find, result = len(symbols), self.table.get, self.result.tolist()
        size = 1 << (n - 1).bit_length()

        def key(left: int, right: int, place: int) -> int:
            rank = find(left << 32 | right)
            return _NONE if rank is None else rank * size + place

        tree = [_NONE] * size + list(map(key, symbols, symbols[1:], range(n)))
        tree += [_NONE] * (2 * size - len(tree))
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = [*range(1, n + 1), n], [*range(-1, n)]
        symbols.append(_GONE)
        while tree[1] < _NONE:
            rank, at = divmod(tree[1], size)
            gone, left = after[at], before[at]
            right = after[at] = after[gone]
            before[right] = at
            symbols[at], symbols[gone] = result[rank], _GONE
            changed = [(gone, _NONE), (at, key(symbols[at], symbols[right], at))]
            if left >= 0:
                changed.append((left, key(symbols[left], symbols[at], left)))
            for place, new in changed:
                node = size + place
                if node < 2 * size:
                    tree[node] = new
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [s for s in symbols if s != _GONE]

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        rank = self.ranks(left, right)
        return np.where(rank < _NONE, rank * size + place, _NONE)


class _Runs(dict):
    """The words, by their places, of texts without ASCII white space."""

    def __init__(self, coder: WordCoder):
        self.coder = coder

    def __missing__(self, run: bytes) -> tuple[int, ...]:
        coder, words = self.coder, []
        for i, part in enumerate(coder.cut.split(run.decode())):
            # Letter by letter: a sigma is lower-cased alike everywhere.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words += [part] if i % 2 else coder.pattern.findall(plain)
        places = coder.words
        self[run] = found = tuple([places.setdefault(w, len(places)) for w in words])
        return found


class WordCoder:
    """Ids of texts, as a vocabulary file of the tokenizers library defines
    them, whose words end in a suffix and are lower-cased (the file's rules
    are checked when it is read)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["normalizer"]["normalizers"]
        split, letters = spec["pre_tokenizer"]["pretokenizers"]
        known = (
            [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and steps[1]["pattern"] == {"Regex": r"\s+"} and steps[1]["content"] == " "
            and split["type"] == "Split" and split["behavior"] == "Removed" and split["invert"]
            and letters["type"] == "ByteLevel" and not letters["add_prefix_space"] and not letters["use_regex"]
            and spec["post_processor"] is None and spec["decoder"] is None
            and spec["added_tokens"] and not any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized"))
            and not any(model[k] for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")))
        if not known:
            raise ValueError(f"{path} has rules other than those of a lower-case vocabulary with word ends")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = vocab | added
        self.tokens = [""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.tokens[i] = token
        table = byte_letters()
        self.inner = np.array([vocab[c] for c in table])
        self.last = np.array([vocab[c + end] for c in table])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = Merges([vocab[a] for a, _ in merges], [vocab[b] for _, b in merges], [vocab[a + b] for a, b in merges])
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.added = added
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self._forget()

    def _forget(self) -> None:
        self.runs = _Runs(self)
        # Each word with its place below; tokens that the file adds come first.
        self.words = {token: i for i, token in enumerate(self.added)}
        self.ids = np.array(list(self.added.values()), np.int32)
        self.begin, self.size = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)

    def _learn(self, words: list[str]) -> None:
        """Add the ids of ``words``, which are new."""
        raw = [w.encode() for w in words]
        size = np.fromiter(map(len, raw), np.int64, len(raw))
        end = np.cumsum(size)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        symbols[end - 1] = self.last[data[end - 1]]
        found, owner = [], []
        width = np.int64(1) << np.ceil(np.log2(size)).astype(np.int64)
        for w in np.unique(width).tolist():
            own = np.flatnonzero(width == w)
            if w > LONG_WORD:
                for i in own.tolist():
                    found.append(np.array(self.merges.apply_long(symbols[end[i] - size[i] : end[i]].tolist())))
                    owner.append(np.full(len(found[-1]), i))
                continue
            for mine in np.array_split(own, -(-len(own) * w // MAX_SYMBOLS)):
                column = np.arange(w)
                inside = column < size[mine, None]
                block = np.full(inside.shape, _GONE)
                block[inside] = symbols[((end - size)[mine, None] + column)[inside]]
                merged = self.merges.apply(block)
                left = merged != _GONE
                found.append(merged[left])
                owner.append(np.repeat(mine, left.sum(axis=1)))
        found, owner = np.concatenate(found), np.concatenate(owner)
        order = np.argsort(owner, kind="stable")
        sizes = np.bincount(owner, minlength=len(words))
        self.begin = np.append(self.begin, len(self.ids) + np.cumsum(sizes) - sizes)
        self.size = np.append(self.size, sizes)
        self.ids = np.append(self.ids, found[order].astype(np.int32))

    def encode(self, column: pa.Array) -> pa.Array:
        """A list of ids for each text; null is an empty text."""
        if len(self.runs) > MAX_RUNS:
            self._forget()
        data, bounds = spans.utf8(column)
        raw, find, known = data.tobytes(), self.runs.__getitem__, len(self.words)
        words = [list(chain.from_iterable(map(find, raw[a:b].split()))) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
        if len(self.words) > known:
            self._learn(list(islice(self.words, known, None)))
        first = np.cumsum([0, *map(len, words)])
        word = np.fromiter(chain.from_iterable(words), np.int64, first[-1])
        size = self.size[word]
        until = np.append(0, np.cumsum(size))
        own = np.repeat(self.begin[word] - until[:-1], size) + np.arange(until[-1])
        return pa.LargeListArray.from_arrays(until[first], self.ids[own]).cast(pa.list_(pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list, joined by spaces, as the library joins
        those of a file without a decoder. Unknown ids and nulls add nothing."""
        flat = pc.list_flatten(ids)
        tokens = pa.array(self.tokens, pa.string())
        known = pc.and_kleene(pc.greater_equal(flat, 0), pc.less(flat, len(self.tokens))).fill_null(False)
        owner = pc.list_parent_indices(ids).filter(known).to_numpy()
        found = tokens.take(flat.filter(known))
        offsets = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, found), " ")


@lru_cache(maxsize=2)
def word_coder(path: str) -> WordCoder:
    """One coder for each worker process and file."""
    return WordCoder(path)


def word_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) of each row, with no special tokens
    around a text; those that a text holds are recognised.

    Null and empty texts have no ids, repeated rows stay, other columns are
    ignored. A map over the rows, with no shuffle; a worker holds about 1 MB of
    text at once, or one longer text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in spans.pieces(batches, "text"):
            ids = word_coder(vocabulary).encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key"), ids], ["key", "ids"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(rows: DataFrame, vocabulary: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key``, ``ids`` and the ``text`` they stand for. Null ids give an
    empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy(zero_copy_only=False)
            slot = np.cumsum(sizes, dtype=np.int64) // MAX_IDS
            cuts = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                text = word_coder(vocabulary).decode(part.column("ids"))
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("ids"), text], ["key", "ids", "text"])

    rows = rows.select(rows[key].alias("key"), rows[ids].alias("ids"))
    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(run, f"key {kind}, ids array<int>, text string")
    return out.withColumnsRenamed({"key": key, "ids": ids})

"""Token ids of texts, from a byte-level BPE file of the tokenizers library.

In such a vocabulary no token spans certain places, such as the one before a
space that follows another character, so a text is the concatenation of units
cut there. Tokens that the file adds to the vocabulary, such as the end of a
text, are units of their own wherever a text holds them. Each worker keeps the ids of units it has met, under 64-bit hashes,
and gives only new ones to the tokenizer."""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from chainlens.llm.spans import Texts, utf8

MAX_UNITS = 2_000_000  # kept by a worker; beyond them it starts anew
_JOINED = 500
_BYTE = np.arange(256)
_SPACE = np.isin(_BYTE, [*range(0x09, 0x0E), *range(0x1C, 0x21)])
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) & (_BYTE < 128)
_OTHER = ~_LETTER & (_BYTE < 128)
#: Last two bytes of the UTF-8 forms of white space beyond ASCII.
_WIDE = [tuple(chr(i).encode()[-2:]) for i in range(0x80, 0x3001) if chr(i).isspace()]
_WIDE_LAST, _WIDE_BEFORE = (np.isin(_BYTE, [pair[i] for pair in _WIDE]) for i in (1, 0))


def split_units(column: pa.Array, added: re.Pattern[bytes] | None = None) -> Texts:
    """Texts cut where no token continues: before white space that follows
    another character, after an ASCII letter that no letter follows, and
    after a single line break. What ``added`` matches stays whole."""
    data, bounds = utf8(column)
    n = len(data)
    cut = np.zeros(n, bool)
    if n > 1:
        space = _SPACE[data]
        solid = ~space  # ends a character that is surely no white space
        solid[1:] &= ~(_WIDE_LAST[data[1:]] & _WIDE_BEFORE[data[:-1]])
        cut[1:] = (solid[:-1] & space[1:]) | (_LETTER[data[:-1]] & _OTHER[data[1:]])
        cut[2:] |= solid[:-2] & (data[1:-1] == 0x0A) & (data[2:] > 0x20) & (data[2:] < 0x7F)
    if added is not None:
        raw = data.tobytes()
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            for match in added.finditer(raw, a, b):
                cut[match.start() : match.end()] = False
                cut[match.start()] = True
                cut[match.end() : match.end() + 1] = True
    cut[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    start = np.flatnonzero(cut)
    return Texts(data, bounds, start, np.append(start[1:], n)[: len(start)], np.searchsorted(start, bounds))


class Encoder:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        if any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError(f"{path} adds tokens that depend on the text around them")
        longest_first = sorted((t.content.encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, longest_first))) if longest_first else None
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens[i] = token.startswith("Ġ")  # how the vocabulary writes a space
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of units, in order
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where their ids lie
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _encode(self, strings: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _store(self, ids: np.ndarray) -> None:
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)

    def _learn(self, keys: np.ndarray, units: list[str]) -> None:
        """Units that begin with their only white space, a space, are encoded
        many at once, for the vocabulary marks where each begins."""
        spaced = np.array([u[0] == " " and len(u.split()) == 1 and not u[1].isspace() and not u[-1].isspace() for u in units])
        plain, odd = np.flatnonzero(spaced), np.flatnonzero(~spaced).tolist()
        order, sizes, first = [], [], self.used
        groups = [plain[i : i + _JOINED].tolist() for i in range(0, len(plain), _JOINED)]
        for group, ids in zip(groups, self._encode(["".join([units[i] for i in g]) for g in groups])):
            ids = np.array(ids, np.uint32)
            cuts = np.flatnonzero(self.opens[ids])
            if len(cuts) == len(group):
                self._store(ids)
                order += group
                sizes += np.diff(np.append(cuts, len(ids))).tolist()
            else:
                odd += group
        for i in range(0, len(odd), _JOINED):
            found = self._encode([units[j] for j in odd[i : i + _JOINED]])
            self._store(np.array([x for f in found for x in f], np.uint32))
            sizes += [len(f) for f in found]
        order = np.array(order + odd)
        size, begin = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        size[order] = sizes
        begin[order] = first + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known, keys)
        self.known, self.begin, self.size = (
            np.insert(old, at, new) for old, new in ((self.known, keys), (self.begin, begin), (self.size, size)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and the bounds of each text's ids
        among them. Null is an empty text."""
        texts = split_units(column, self.added)
        if not len(texts.start):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        units, which = np.unique(texts.hashes(), return_inverse=True)
        new = np.flatnonzero(~np.isin(units, self.known, assume_unique=True))
        if len(new):
            if len(self.known) + len(new) > MAX_UNITS and len(self.known):
                self._forget()
                new = np.arange(len(units))
            example = np.zeros(len(units), np.int64)
            example[which] = np.arange(len(which))
            data, at = texts.data.tobytes(), example[new]
            self._learn(units[new], [data[a:b].decode() for a, b in zip(texts.start[at].tolist(), texts.end[at].tolist())])
        place = np.searchsorted(self.known, units)
        begin, lengths = self.begin[place][which], self.size[place][which]
        ends = np.append(0, np.cumsum(lengths))
        own = np.repeat(begin - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[own], ends[texts.first]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and file."""
    return Encoder(path)


def crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

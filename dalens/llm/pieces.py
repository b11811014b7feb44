"""Token ids of whole text columns, with each distinct piece of text encoded once.

Texts are cut into pieces, and pieces are told apart by 64-bit keys (see ``words``), so no
Python object is made for a piece that was met before.  The ids of known pieces lie in
a table of fixed size, which a Python worker keeps for its next tasks.
"""

from __future__ import annotations

import numpy as np

from dalens.llm.bpe import LibraryEncoder, encoder
from dalens.llm.words import SPACES, keyed

SLOTS = 21  # bits of a key that name its slot; a slot knows one piece, the last that needed it
KEPT_IDS = 1 << 23  # of known pieces
TEXT_BYTES = 2 << 20  # cut into pieces at once
PLACED = 1 << 18  # pieces whose ids are put in place at once
_SHORT = 255  # ids of a piece that is kept, at most

# A piece is a run of letters or of symbols, or one digit.  The bytes of Latin letters (up to U+017F) count as letters.
_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xC6)]] = _LETTER
_KIND[48:58] = _DIGIT
_KIND[SPACES] = _SPACE
# The vocabulary's own rules cut words with other characters or an apostrophe.
_RULED = np.zeros(256, dtype=bool)
_RULED[[ord("'"), 0xC2, *range(0xC6, 0x100)]] = True
_LATIN = np.zeros(256, dtype=bool)
_LATIN[0xC3:0xC5] = True
_NO_LETTERS = [int.from_bytes(c.encode()) for c in "\u00d7\u00f7\u0130"]  # two signs, and a letter that becomes two when lowered


def _cut(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each piece or undivided word, whether it is such a word, and whether it may hold a control string."""
    kind = np.append(_KIND[data], np.uint8(_SPACE))
    change = np.empty(len(kind), dtype=bool)
    change[0], change[1:] = True, kind[1:] != kind[:-1]
    change[at] = True
    change |= kind == _DIGIT
    marks = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    latin = np.flatnonzero(_LATIN[data])
    latin = latin[np.isin(data[latin].astype(np.int64) << 8 | data[latin + 1], _NO_LETTERS)]
    ruled = np.concatenate([np.flatnonzero(_RULED[data]), latin, marks])
    whole, marked = np.zeros(len(kind), dtype=bool), np.zeros(len(kind), dtype=bool)
    if len(ruled):
        edge = (kind == _SPACE) | np.append(False, kind[:-1] == _SPACE)
        edge[at] = True
        edges = np.append(np.flatnonzero(edge), len(kind))
        count = np.zeros(len(kind), dtype=bool)
        count[ruled] = True
        word = np.flatnonzero(np.logical_or.reduceat(count, edges[:-1]))
        first, size = edges[word], edges[word + 1] - edges[word]
        inside = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
        change[inside] = False
        change[first] = whole[first] = True
        marked[edges[np.searchsorted(edges, marks, side="right") - 1]] = True
    places = np.flatnonzero(change)
    stop = np.append(places[1:], len(data))
    some = kind[places] != _SPACE
    start, stop = places[some], stop[some]
    return start, stop, whole[start], marked[start]


class ColumnEncoder:
    """Encodes texts of columns with one vocabulary; ids are 16-bit integers if the vocabulary allows."""

    def __init__(self, vocabulary_json: str):
        self.tool = encoder(vocabulary_json, LibraryEncoder)
        self.forget()

    def forget(self) -> None:
        """Keep nothing."""
        self.keys = np.zeros(1 << SLOTS, np.uint64)
        self.keys[0] = 1  # so that no empty slot seems to know a piece
        self.entries = np.zeros(1 << SLOTS, np.uint32)  # where the ids begin, times 256, and how many there are
        self.ids = np.zeros(0, self.tool.kind)

    def _encoded(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some pieces and undivided words, and how many each has."""
        raw = memoryview(data)
        shown = [str(raw[a:b], "utf-8") for a, b in zip(start.tolist(), stop.tolist())]
        ruled = np.flatnonzero(whole)
        words = self.tool.encode([shown[i] for i in ruled.tolist()])
        plain = np.flatnonzero(~whole)
        ids, ends = self.tool.coded([shown[i].lower() for i in plain.tolist()])
        size = np.zeros(len(shown), np.int64)
        size[ruled], size[plain] = [len(w) // self.tool.kind().itemsize for w in words], np.diff(ends, prepend=0)
        out, begin = np.zeros(size.sum(), self.tool.kind), np.cumsum(size) - size
        out[_places(begin[ruled], size[ruled])] = np.frombuffer(b"".join(words), self.tool.kind)
        out[_places(begin[plain], size[plain])] = ids
        return out, size

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has; text i is ``data[at[i]:at[i + 1]]``."""
        found, sizes, first = [self.ids[:0]], [np.zeros(0, np.int64)], 0
        while first < len(at) - 1:
            last = min(len(at) - 1, max(first + 1, int(np.searchsorted(at, at[first] + TEXT_BYTES, side="right")) - 1))
            ids, size = self._some(data[at[first] : at[last]], at[first : last + 1] - at[first])
            found.append(ids)
            sizes.append(size)
            first = last
        return np.concatenate(found), np.concatenate(sizes)

    def _some(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start, stop, whole, marked = _cut(data, at)
        if len(self.ids) > KEPT_IDS:
            self.forget()
        keys = keyed(data, start, stop)
        slots = (keys >> np.uint64(64 - SLOTS)).view(np.int64)
        entries = self.entries.take(slots)
        begin, size = (entries >> np.uint32(8)).astype(np.int64), (entries & np.uint32(_SHORT)).astype(np.int64)
        unknown = self.keys.take(slots) != keys
        unknown |= marked  # the case of a control string counts, but not in its key
        new = np.flatnonzero(unknown)
        keys[marked] = np.flatnonzero(marked)
        own, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
        first = new[first]
        ids, each = self._encoded(data, start[first], stop[first], whole[first])
        ends = len(self.ids) + np.cumsum(each)
        begin[new], size[new] = (ends - each)[which], each[which]
        pool = np.concatenate([self.ids, ids])
        out = [self.ids[:0]]
        for i in range(0, len(begin), PLACED):
            out.append(pool[_places(begin[i : i + PLACED], size[i : i + PLACED])])
        done = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, at)]
        kept = (each <= _SHORT) & ~marked[first]
        slot = slots[first[kept]]
        self.keys[slot], self.entries[slot] = own[kept], (ends - each)[kept] << 8 | each[kept]
        self.ids = pool if len(ids) < KEPT_IDS else self.ids
        return np.concatenate(out), np.diff(done)


def _places(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``begin[i], begin[i] + 1, ...``: ``size[i]`` places for each i."""
    return np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)


_encoders: dict[int, ColumnEncoder] = {}


def column_encoder(vocabulary_json: str) -> ColumnEncoder:
    """The encoder of a vocabulary in this Python process, made once."""
    key = hash(vocabulary_json)
    if key not in _encoders:
        _encoders[key] = ColumnEncoder(vocabulary_json)
    return _encoders[key]

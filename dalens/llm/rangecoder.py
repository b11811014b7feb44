"""A range coder for token ids whose blocks are coded side by side.

Ids are cut into blocks of ``BLOCK`` that share only a table of how often each id occurs,
kept as block 0: predictions and coder start anew in each, and each has a checksum.  Three
predictions drive the coder: the id that last followed the two ids before (order 2), the
one that last followed the id before (order 1), and the table (order 0).  Which of them is
right is itself coded with adaptive chances, mixed by how reliable the two contexts have
been so far.  One numpy step codes one id of every block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 4096
LANES = 1024  # blocks coded side by side
_TOTAL_BITS, _RATE = 13, 4
_TABLE_BITS = 19
# A range of at least 32 bits lasts for one choice and one id of the table; then it is refilled by a word.
_LEAST, _WORD, _ONE = np.uint64(1 << 32), np.uint64(32), np.uint64(1)
_CONTEXTS = 1024
_SPARE = 16  # row of chances for finished blocks, after 16 states of trust
_ID = (1 << 16) - 1  # a context holds the id that last followed it, and above that its trust
_TRUST = np.array([0, 0, 1, 1, 1, 2, 3, 3], dtype=np.int32) << 16  # after a wrong guess, then after a right one
_SIZE = np.uint64((1 << 20) - 1)  # part of a table entry; the start stands above it
_LAST_PLACE = np.uint64((1 << _TABLE_BITS) - 1)
# Where the chances of the second and third prediction start, and where they move after each of the three.
_START = np.array([[1 << 11], [1 << 12]], dtype=np.int64)
_TOWARDS = np.array([[i if i <= right else (1 << _TOTAL_BITS) - 16 * (3 - i) for right in range(3)] for i in (1, 2)], dtype=np.int64)
# Only after the third prediction (or in a finished block: 3) the table is used: its bits, and what leads past its ids.
_BITS = np.array([0, 0, _TABLE_BITS, 0], dtype=np.uint64)
_KIND = np.array([2, 0, 1, 0], dtype=np.int8)  # by which contexts are right: none, that of two ids, of one, both
_PAST = np.array([1 << 16, 1 << 16, 0, 1 << 16], dtype=np.int64)


def _shares(ids: np.ndarray) -> np.ndarray:
    """Share of each id in ``1 << _TABLE_BITS`` places, at least one for every id that occurs."""
    counts = np.bincount(ids, minlength=1 << 16)
    sizes = counts * ((1 << _TABLE_BITS) - np.count_nonzero(counts)) // max(1, len(ids)) + (counts > 0)
    sizes[sizes.argmax()] += (1 << _TABLE_BITS) - sizes.sum()
    return sizes.astype("<u4")


class _Lanes:
    """Predictions and coder state of blocks side by side; with ``words`` it decodes them.

    In coding, ``low`` is the start of the range, in decoding the distance from there to the code.
    Lookups stand in for conditions, which are slow where they hold at random.
    """

    def __init__(self, lanes: int, shares: np.ndarray, words: np.ndarray | None = None, at: np.ndarray | None = None):
        size = shares.astype(np.uint64)
        self.table = np.append((np.cumsum(size) - size) << np.uint64(20) | size, _ONE)  # the last entry leaves the range as it is
        self.chances = np.repeat(_START, lanes * (_SPARE + 1), axis=1)
        self.base = np.arange(lanes) * (_SPARE + 1)
        self.first = np.arange(2 * lanes).reshape(2, lanes) * _CONTEXTS
        self.slots = np.empty_like(self.first)
        self.lanes = np.arange(lanes)
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, (1 << 64) - 1, np.uint64)
        self.bounds = np.zeros((4, lanes), np.uint64)  # of the three predictions in the range
        self.known = np.zeros(2 * lanes * _CONTEXTS, np.int32)  # contexts of two ids, then of one
        self.before = [np.zeros(lanes, np.uint32) for _ in range(2)]  # hashes of the last two ids
        self.words, self.at = words, at
        self.out: list[np.ndarray] = []  # at each step a word of each lane, and whether it counts
        self.counts: list[np.ndarray] = []
        self.written = np.zeros(lanes, np.int64)
        self.carried: list[tuple[np.ndarray, np.ndarray]] = []  # lanes, and their words so far, when ``low`` passed 64 bits
        if words is not None:
            self.placed = np.repeat(np.arange(1 << 16, dtype=np.uint16), shares)
            self.low = words[at].astype(np.uint64) << _WORD | words[at + 1]
            self.at = at + 2

    def id(self, value: np.ndarray | None, used: np.ndarray | None) -> np.ndarray:
        """Code one id in the lanes that still have one (all, without ``used``)."""
        one, two = self.before
        np.add(self.first[0], one >> np.uint32(22) ^ (two >> np.uint32(12) & np.uint32(_CONTEXTS - 1)), out=self.slots[0])
        np.add(self.first[1], one >> np.uint32(22), out=self.slots[1])
        known = self.known.take(self.slots, mode="clip")
        guess, trust = known & _ID, known >> 16

        # Which prediction is right.
        row = self.base + (trust[1] + (trust[0] << 2)) if used is None else self.base + np.where(used, trust[1] + (trust[0] << 2), _SPARE)
        chances = self.chances.take(row, axis=1, mode="clip")
        part = self.range >> np.uint64(_TOTAL_BITS)
        np.multiply(part, chances.view(np.uint64), out=self.bounds[1:3])
        np.left_shift(part, np.uint64(_TOTAL_BITS), out=self.bounds[3])
        if value is None:
            kind = (self.low >= self.bounds[1]).view(np.int8) + (self.low >= self.bounds[2]).view(np.int8)
        else:
            right = guess == value
            kind = _KIND.take(right[0].view(np.int8) + (right[1].view(np.int8) << 1))
        place = self.lanes + kind * np.int64(len(self.lanes))
        start = self.bounds.take(place, mode="clip")
        size = self.bounds.take(place + len(self.lanes), mode="clip") - start
        change = _TOWARDS.take(kind, axis=1, mode="clip")
        change -= chances
        change >>= _RATE
        change += chances
        self.chances[0][row], self.chances[1][row] = change
        if used is not None:
            start, size, kind = start * used, np.where(used, size, self.range), np.where(used, kind, 3)

        # The id itself, unless it was predicted.
        part = size >> _BITS.take(kind)
        if value is None:
            self.low -= start
            plain = self.placed.take(np.minimum(self.low // part, _LAST_PLACE).view(np.int64), mode="clip")
            found = np.concatenate([guess, plain[None]]).take(place, mode="clip")
            right = guess == found
            entry = self.table.take(plain + _PAST.take(kind), mode="clip")
            self.low -= part * (entry >> np.uint64(20))
        else:
            found = value
            entry = self.table.take(value + _PAST.take(kind), mode="clip")
            start += part * (entry >> np.uint64(20))
            self.low += start
            over = np.flatnonzero(self.low < start)
            if len(over):
                self.carried.append((over, self.written[over]))
        self.range = part * (entry & _SIZE)

        # A word moves out of the state (or, in decoding, into it) where the range has become small.
        small = self.range < _LEAST
        shift = small * _WORD
        self.range <<= shift
        if value is None:
            self.low <<= shift
            self.low |= self.words.take(self.at, mode="clip") * small
            self.at += small
        else:
            self.out.append((self.low >> _WORD).astype(np.uint32))
            self.counts.append(small)
            self.written += small
            self.low <<= shift

        self.known[self.slots] = _TRUST.take(trust + (right.view(np.int8) << 2), mode="clip") | found
        self.before = [found.astype(np.uint32) * np.uint32(0x9E3779B1), one]
        return found

    def finished(self) -> list[np.ndarray]:
        """The words of each lane."""
        for shift in (_WORD, np.uint64(0)):
            self.out.append((self.low >> shift).astype(np.uint32))
            self.counts.append(np.ones(len(self.lanes), bool))
        word = np.array(self.out).T[np.array(self.counts).T]
        ends = np.cumsum(self.written + 2)
        if self.carried:
            over, written = (np.concatenate(x) for x in zip(*self.carried))
            at, more = np.unique(ends[over] - self.written[over] - 2 + written - 1, return_counts=True)
            while len(at):
                total = word[at] + more.astype(np.uint64)
                word[at] = total.astype(np.uint32)
                at, more = at[total >= _LEAST] - 1, np.ones(np.count_nonzero(total >= _LEAST), np.int64)
        return np.split(word.astype("<u4", copy=False), ends[:-1])


def packed(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """The table and the blocks of ``ids`` (below 65,536) in coded form, and a checksum of each."""
    shares = _shares(ids)
    blocks, sums = [zlib.compress(shares.tobytes())], [zlib.crc32(shares)]
    for first in range(0, len(ids), BLOCK * LANES):
        part = ids[first : first + BLOCK * LANES]
        lanes = -(-len(part) // BLOCK)
        sizes = np.minimum(len(part) - np.arange(lanes) * BLOCK, BLOCK)
        table = np.zeros(lanes * BLOCK, np.uint16)
        table[: len(part)] = part
        table = np.ascontiguousarray(table.reshape(lanes, BLOCK).T)
        coder = _Lanes(lanes, shares)
        for step in range(int(sizes.max())):
            coder.id(table[step].astype(np.int32), sizes > step if step >= sizes[-1] else None)
        blocks.extend(x.tobytes() for x in coder.finished())
        sums.extend(zlib.crc32(part[i : i + BLOCK].astype("<u4")) for i in range(0, len(part), BLOCK))
    return blocks, sums


def _read_shares(block: bytes, known: int) -> np.ndarray:
    try:
        raw = zlib.decompress(block)
    except zlib.error:
        raw = b""
    if not raw or zlib.crc32(raw) != known:
        raise ValueError("block 0 is damaged")
    return np.frombuffer(raw, "<u4")


def unpacked(blocks: list[bytes], sums: list[int], total: int) -> np.ndarray:
    """The ids of coded blocks, ``total`` in all; raises ValueError for a damaged block."""
    shares, out = _read_shares(blocks[0], sums[0]), []
    for first in range(1, len(blocks), LANES):
        part = blocks[first : first + LANES]
        count = min(total - (first - 1) * BLOCK, len(part) * BLOCK)
        sizes = np.minimum(count - np.arange(len(part)) * BLOCK, BLOCK)
        lengths = np.array([len(b) // 4 for b in part])
        words = np.frombuffer(b"".join([*part, bytes(BLOCK * 8)]), "<u4")
        coder = _Lanes(len(part), shares, words, np.cumsum(lengths) - lengths)
        table = np.zeros((BLOCK, len(part)), np.uint16)
        for step in range(int(sizes.max())):
            # A damaged block may ask for words past the end; its checksum tells.
            np.minimum(coder.at, len(words) - 2, out=coder.at)
            table[step] = coder.id(None, sizes > step if step >= sizes[-1] else None)
        ids = table.T.reshape(-1)[:count].astype("<u4")
        for i, known in enumerate(sums[first : first + LANES]):
            if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK]) != known:
                raise ValueError(f"block {first + i} is damaged")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, "<u4")

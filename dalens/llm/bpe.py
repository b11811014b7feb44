"""Byte-pair encoding and decoding of text columns with a public vocabulary file.

The merge step is the contiguous rank array: every short word holds its parts and
the merge ranks of adjacent parts in one row; the row's minimum names the next
merge, which deletes one boundary and refreshes the two ranks beside it.  Rows of
equally long words form one matrix, so a step of numpy serves thousands of words.
Long words (keys, base64, unspaced scripts) use a heap over linked parts instead,
whose cost stays near linear.

Results equal the ``tokenizers`` library's for vocabularies of this form: NFC,
lower case, letters / single digits / symbols as pieces, byte-level characters
and an end-of-word suffix.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from dalens.llm.memory import emptied_after_tasks, tidy

LONG_WORD = 64  # parts; longer words take the heap
CACHED_BYTES = 96 << 20  # of pieces and their ids kept by a Python worker
LEARNED = 100_000  # pieces encoded at once
ENTRY_BYTES = 200  # of a kept piece besides its text and ids
_NONE = np.int32(2**31 - 1)


def vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


# Latin letters and usual punctuation: all versions of Unicode agree on them, and NFC leaves them as they are.
_rare = re.compile("[^\x00-\u012f\u0131-\u017f\u2010-\u2027\u2030-\u205e\u20ac]")
_CLASSES = {r"\p{L}": "a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\u017f", r"\p{N}": "0-9²³¹¼½¾", r"\s": "\t-\r \x85\xa0"}


class PieceEncoder:
    """Encodes texts by their pieces, the words of a vocabulary's rules; keeps ids of pieces, up to a fixed number of bytes.

    Subclasses encode distinct pieces in ``encode_pieces``.
    """

    kind: type = np.int32  # of the ids

    def __init__(self, spec: dict):
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        pattern = split["pattern"]["Regex"]
        self.normalizer = Tokenizer.from_str(json.dumps(spec)).normalizer
        self.splitter = Split(Regex(pattern), split["behavior"].lower(), split["invert"])
        for name, characters in _CLASSES.items():  # the rules have these names inside brackets only
            pattern = pattern.replace(name, characters)
        self.pieces = re.compile(pattern)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.forget()

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of distinct pieces, as the bytes of integers."""
        raise NotImplementedError

    def forget(self) -> None:
        """Keep nothing."""
        self.kept: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # kept before ``kept`` was begun; what is used again moves over
        self.held = 0  # bytes of what is in ``kept``

    def pieces_of(self, text: str) -> list[str]:
        """The pieces of a text.

        With rarer characters the vocabulary's own rules decide, as versions of Unicode
        differ in what they count as a letter and how they lower it.
        """
        if text.isascii() or not _rare.search(text):
            return self.pieces.findall(text.lower())
        return [piece for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def learn(self, pieces: set[str]) -> None:
        """Have the ids of all ``pieces`` in ``kept``, encoding those that are not known yet."""
        if self.held > CACHED_BYTES // 2:
            self.older, self.kept, self.held = self.kept, {}, 0
        new = pieces - self.kept.keys()
        found = {piece: self.older[piece] for piece in new & self.older.keys()}
        found |= self.encode_pieces(list(new - found.keys()))
        self.kept |= found
        self.held += ENTRY_BYTES * len(found) + sum(map(len, found)) + sum(map(len, found.values()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as the bytes of integers."""
        out, waiting, split = [], set(), []
        for i, text in enumerate(texts):
            parts = self.cut.split(text) if self.cut and "<|" in text else [text]
            split.append([self.special[p] if p in self.special else self.pieces_of(p) for p in parts])
            for part in split[-1]:
                if isinstance(part, list):
                    waiting.update(part)
            if len(waiting) > LEARNED or i == len(texts) - 1:
                self.learn(waiting)
                get = self.kept.__getitem__
                out.extend(b"".join([b"".join(map(get, p)) if isinstance(p, list) else self.kind(p).tobytes() for p in own]) for own in split)
                waiting, split = set(), []
        return out


class WordPairEncoder(PieceEncoder):
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        super().__init__(spec)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"]
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int32)
        self.final = np.array([vocab[c + suffix] for c in characters], dtype=np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        right = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in merges], dtype=np.int32)
        pairs = left << 32 | right
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.made = pairs[order], order.astype(np.int32), made
        names = sorted({**vocab, **self.special}.items(), key=lambda x: x[1])
        shown = [""] * (names[-1][1] + 1)
        for token, number in names:
            shown[number] = token
        self.tokens = pa.array(shown)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of parts, or a number above all ranks."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], _NONE)

    def merge_rows(self, parts: np.ndarray) -> list[np.ndarray]:
        """Final parts of equally long words, one row each."""
        done: list[np.ndarray] = [parts[:0]] * len(parts)
        rows = np.arange(len(parts))
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1]
            if width == 1:
                least, low = np.zeros(len(rows), np.int64), np.full(len(rows), _NONE)
            else:
                least = ranks.argmin(axis=1)
                low = ranks[np.arange(len(rows)), least]
            over = low == _NONE
            if over.any():
                for i, row in zip(rows[over], parts[over]):
                    done[i] = row
                go = ~over
                rows, parts, ranks, least, low = rows[go], parts[go], ranks[go], least[go], low[go]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            parts[each, least] = self.made[low]
            keep = np.ones(parts.shape, dtype=bool)
            keep[each, least + 1] = False
            parts = parts[keep].reshape(len(rows), width - 1)
            keep = keep[:, 1:]  # the rank between the two merged parts goes with its boundary
            ranks = ranks[keep].reshape(len(rows), width - 2)
            for at in (least - 1, least):
                ok = np.flatnonzero((at >= 0) & (at < width - 2))
                ranks[ok, at[ok]] = self.rank(parts[ok, at[ok]], parts[ok, at[ok] + 1])
        return done

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Final parts of one long word: the same merges, found through a heap."""
        value = parts.tolist()
        after, before = [*range(1, len(value)), -1], [*range(-1, len(value) - 1)]
        ranks = self.rank(parts[:-1], parts[1:])
        heap = [(int(r), i, value[i], value[i + 1]) for i, r in enumerate(ranks) if r != _NONE]
        heapq.heapify(heap)
        known: dict[tuple[int, int], int] = {}
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if value[i] != a or j < 0 or value[j] != b:
                continue
            value[i], value[j] = int(self.made[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    pair = value[x], value[y]
                    if pair not in known:
                        known[pair] = int(self.rank(np.array(pair[:1]), np.array(pair[1:]))[0])
                    if known[pair] != _NONE:
                        heapq.heappush(heap, (known[pair], x, *pair))
        return np.array([v for v in value if v >= 0], dtype=np.int32)

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of distinct pieces, as the bytes of 32-bit integers."""
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        out = {}
        order = np.argsort(sizes, kind="stable")
        cuts = np.flatnonzero(np.diff(sizes[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            width = int(sizes[group[0]])
            data = np.frombuffer(b"".join([raw[i] for i in group]), dtype=np.uint8).reshape(len(group), width)
            parts = self.inner[data]
            parts[:, -1] = self.final[data[:, -1]]
            if width > LONG_WORD:
                merged = [self.merge_long(row) for row in parts]
            else:
                merged = self.merge_rows(parts)
            for i, row in zip(group, merged):
                out[pieces[i]] = row.tobytes()
        return out

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token strings of each list of ids, joined by one space."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


class LibraryEncoder(PieceEncoder):
    """Has the ``tokenizers`` library encode each distinct piece; ids are 16-bit integers if the vocabulary allows."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        super().__init__(spec)
        suffix = spec["model"]["end_of_word_suffix"]
        most = max([*spec["model"]["vocab"].values(), *self.special.values()])
        self.kind = np.uint16 if most < 1 << 16 else np.int32
        self.last = np.zeros(most + 1, dtype=bool)  # ids that end a piece
        self.last[[i for token, i in spec["model"]["vocab"].items() if token.endswith(suffix)]] = True
        shown_bytes = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "ByteLevel"]
        between = {"type": "CharDelimiterSplit", "delimiter": " "}
        plain = {"truncation": None, "padding": None, "normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [between, *shown_bytes]}}
        self.tokenizer = Tokenizer.from_str(json.dumps(spec | plain))  # of pieces with a space between them

    def coded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and where those of each end."""
        found = [np.zeros(0, self.kind)]
        for i in range(0, len(pieces), 1000):
            text = " ".join(pieces[i : i + 1000])
            found.append(np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=self.kind))
        ids = np.concatenate(found)
        return ids, np.flatnonzero(self.last[ids]) + 1

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        ids, ends = self.coded(pieces)
        out, raw, start = {}, ids.tobytes(), 0
        for piece, end in zip(pieces, (ends * ids.itemsize).tolist(), strict=True):
            out[piece], start = raw[start:end], end
        return out


_encoders: dict[tuple[type, int], PieceEncoder] = {}


def encoder(vocabulary_json: str, kind: type[PieceEncoder] = WordPairEncoder) -> PieceEncoder:
    """The encoder of a vocabulary in this Python process, made once."""
    key = kind, hash(vocabulary_json)
    if key not in _encoders:
        _encoders[key] = kind(vocabulary_json)
    return _encoders[key]


@emptied_after_tasks
def _forget_all() -> None:
    for tool in _encoders.values():
        tool.forget()


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``size`` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        past = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, past + size, side="right")))
        yield batch.slice(first, last - first)
        first = last


def encoded_and_decoded(docs: DataFrame, vocabulary_json: str, text: str = "text", ids: str = "ids", decoded: str | None = "decoded") -> DataFrame:
    """``docs`` without its text, plus the text's token ids and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.  Columns named like
    the two new ones are replaced.  Repeated rows stay; there is no shuffle.  Without a
    name for ``decoded``, nothing is decoded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)
    kept = [c for c in docs.columns if c not in (text, ids, decoded)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(ids, T.ArrayType(T.IntegerType(), False)), *([T.StructField(decoded, T.StringType())] if decoded else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        for whole in batches:
            for batch in slices(whole, text):
                lists = id_lists(tool.encode(pc.fill_null(batch.column(text), "").to_pylist()))
                columns = [*[batch.column(c) for c in kept], lists, *([tool.decode(lists)] if decoded else [])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*kept, text).mapInArrow(tidy(run), schema)


def id_lists(found: list[bytes]) -> pa.ListArray:
    """A list column from the bytes of 32-bit integers."""
    ends = np.zeros(len(found) + 1, dtype=np.int32)
    np.cumsum([len(f) // 4 for f in found], out=ends[1:])
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))

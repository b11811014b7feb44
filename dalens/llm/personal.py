"""Personal data in texts: patterns, and a trained character tagger that finds what they miss.

The tagger learns from spans that the patterns label in a sample of the texts.  It reads
each text in overlapping windows; where two windows disagree, the one in which the
character lies further from an edge decides.  What it finds beyond the patterns' spans is
added if it passes an exact check of its kind.  E-mail addresses hold an @ and the other
kinds digits, so windows without either are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dalens.llm.bpe import slices
from dalens.llm.tagger import LETTERS, Tagger, letters

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 96, 64
SAMPLE_ROWS = 30_000
SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

_local = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so long runs are read once.
_ip = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_card = re.compile(r"[0-9]([\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_local_phone = re.compile(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}")
_digit = re.compile("[0-9]")
_telling = re.compile("[0-9@]")
_not_digit = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def _good(kind: int, found: str) -> bool:
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = _not_digit.sub("", found)
    return 14 <= len(digits) <= 19 and passes_luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, read outwards from each @."""
    past, at = 0, text.find("@")
    while at >= 0:
        start = past + len(text[past:at].rstrip(_local))
        domain = _domain.match(text, at + 1) if start < at else None
        past = domain.end() if domain else at + 1
        if domain:
            yield start, past
        at = text.find("@", past)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all pattern matches, in order."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if _digit.search(text):
        for kind, pattern in ((1, _ip), (2, _card), (3, _phone)):
            if kind != 3 or "+" in text:
                found.extend((m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end() - m.start() > 6 and _good(kind, m[0]))
    return sorted(found)


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and letters of the windows that hold a digit or an @."""
    if not _telling.search(text):
        return np.zeros(0, np.int64), np.zeros((0, WINDOW), np.int64)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    telling = np.flatnonzero((codes - 48 < 10) | (codes == 64))
    # A character lies in the window of its own step and perhaps in the one before.
    edge = (WINDOW - STEP) // 2
    own = (telling + edge) // STEP
    starts = np.unique(np.concatenate([own, own[(telling + edge) % STEP < WINDOW - STEP] - 1]))
    starts = starts[starts >= 0] * STEP - edge
    at = starts[:, None] + np.arange(WINDOW)
    inside = (at >= 0) & (at < len(codes))
    return starts, np.where(inside, letters(codes[np.clip(at, 0, len(codes) - 1)]), LETTERS - 1)


def added_spans(text: str, known: list[tuple[int, int, int]], starts: np.ndarray, tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of the tagger that touch no known one and pass their kind's check."""
    edge = (WINDOW - STEP) // 2
    if not tags.any():
        return []
    every = np.zeros(len(text) + WINDOW, np.int8)
    for start, row in zip(starts.tolist(), tags):  # the middle of a window decides
        first = max(0, start + edge) if start >= 0 else 0
        every[first : start + WINDOW - edge] = row[first - start : WINDOW - edge]
    for a, _, b in known:
        every[max(0, a - 1) : b + 1] = 0
    cuts = np.flatnonzero(np.diff(every, prepend=0, append=0))
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        kind = int(every[a]) - 1
        if kind < 0 or b - a < 7:
            continue
        part = text[a:b]
        if kind == 0:
            out.extend((a + x, 0, a + y) for x, y in emails(part))
        else:
            for pattern in ((_ip,), (_card,), (_phone, _local_phone))[kind - 1]:
                if (m := pattern.search(part)) and _good(kind, m[0]):
                    out.append((a + m.start(), kind, a + m.end()))
                    break
    return out


def trained_tagger(texts: list[str]) -> Tagger:
    """A tagger that learned from the pattern spans of ``texts``."""
    x, y = [], []
    for text in texts:
        starts, rows = windows(text)
        if len(starts):
            tags = np.zeros(len(text) + 2 * WINDOW, np.int64)
            for a, kind, b in pattern_spans(text):
                tags[a + WINDOW : b + WINDOW] = kind + 1
            x.append(rows)
            y.append(tags[starts[:, None] + WINDOW + np.arange(WINDOW)])
    tagger = Tagger(len(KINDS) + 1)
    if x:
        tagger.train(np.concatenate(x), np.concatenate(y))
    else:
        tagger.p["c"][0] = 100  # nothing to learn from: tag nothing
    return tagger


def with_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` without its text, plus ``spans``: kind, start, end (code points, exclusive), pattern.

    Spans come by start, then by kind (email, ip, card, phone); ``pattern`` tells the patterns'
    own from those that the tagger added.  Null and empty texts have none.  An existing
    column named like ``spans`` is replaced.  The tagger learns from at most
    ``SAMPLE_ROWS`` documents, chosen by a hash of ``key``.
    """
    rows = docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
    chosen = rows.select("k").orderBy(F.xxhash64("k", F.lit(1)), "k").limit(SAMPLE_ROWS)  # keys alone are sorted and broadcast
    labelled = rows.join(F.broadcast(chosen.distinct()), "k", "left_semi").select("text").where("text is not null").mapInArrow(_near_windows, "part string").toArrow().column("part").to_pylist()
    tagger = docs.sparkSession.sparkContext.broadcast(trained_tagger(sorted(labelled)[:: max(1, len(labelled) // 8000)]).p)
    kept = [c for c in docs.columns if c not in (text, spans)]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(spans, T.DataType.fromDDL(SPANS))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Tagger(len(KINDS) + 1)
        model.p = tagger.value
        for whole in batches:
            for batch in slices(whole, text):
                texts = pc.fill_null(batch.column(text), "").to_pylist()
                places = [windows(t) for t in texts]
                rows = np.concatenate([p[1] for p in places])
                tags = np.concatenate([np.zeros((0, WINDOW), np.int8), *[model.tagged(rows[i : i + 512]) for i in range(0, len(rows), 512)]])
                lists, first = [], 0
                for t, (starts, _) in zip(texts, places):
                    own = pattern_spans(t) if len(starts) else []
                    more = added_spans(t, own, starts, tags[first : first + len(starts)])
                    first += len(starts)
                    lists.append([{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for a, k, b, p in sorted([(*s, True) for s in own] + [(*s, False) for s in more])])
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(lists, kind)], names=schema.names)

    return docs.select(*kept, text).mapInArrow(run, schema)


def _near_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of pattern spans, and one stretch without any, of each text."""
    for batch in batches:
        parts = []
        for text in batch.column(0).to_pylist():
            spans = pattern_spans(text)
            parts.extend(text[max(0, a - 60) : b + 60] for a, _, b in spans[:20])
            if other := next((m for m in _telling.finditer(text) if not any(a - 60 < m.start() < b + 60 for a, _, b in spans)), None):
                parts.append(text[max(0, other.start() - 40) : other.end() + 60])
        yield pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], names=["part"])

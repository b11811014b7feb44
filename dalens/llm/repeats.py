"""Stretches of a text that repeat the same few words over and over, and texts without them.

A run has a smallest period ``q`` (words ``q`` apart are identical), spans at least four
periods and six words, and no neighbouring word extends it.  Runs are found online, on
sparse diagonals: each word, in order, lengthens the diagonals on which it repeats an
earlier occurrence, and a diagonal that a word does not lengthen has ended and gives its
run at once, if it is long enough.

Which earlier occurrences count keeps this near linear, even where one word fills a
text.  For lags up to ``w`` (a power of two, above ``w / 2``) only the latest place counts
at which the same ``w`` words stood.  Inside a run that place lies exactly one smallest
period back, so no run is missed and none is found at a multiple of its period.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dalens.llm.words import SPACES, Words, mixed, words_of

LEAST_WORDS, LEAST_PERIODS = 6, 4
RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def earlier_occurrences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """``word, lag`` for every word with an earlier occurrence that counts, in word order."""
    counts = np.diff(words.bounds)
    text = np.repeat(np.arange(words.texts, dtype=np.uint64), counts)
    place = np.arange(len(words.keys)) - np.repeat(words.bounds[:-1], counts)
    seen = mixed(words.keys + text * np.uint64(0x9E3779B97F4A7C15))  # of the last `width` words, within one text
    at, width = np.arange(len(seen)), 1
    places, lags = [at[:0]], [at[:0]]
    while len(at):
        at = at[np.argsort(seen[at], kind="stable")]
        same = seen[at[1:]] == seen[at[:-1]]
        lag = at[1:] - at[:-1]
        near = same & (lag <= width) & (2 * lag > width)
        places.append(at[1:][near])
        lags.append(lag[near])
        again = np.zeros(len(seen), dtype=bool)  # words of twice the width recur only where both halves do
        again[at[1:][same]] = True
        again[at[:-1][same]] = True
        at = np.flatnonzero(again)
        at = at[place[at] >= 2 * width - 1]
        at = at[again[at - width]]
        wider = seen.copy()
        wider[at] = mixed(seen[at] * np.uint64(3) + mixed(seen[at - width] + np.uint64(width)))
        seen, width = wider, 2 * width
    places, lags = np.concatenate(places), np.concatenate(lags)
    order = np.argsort(places, kind="stable")
    return places[order], lags[order]


def ended_runs(places: Sequence[int], lags: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of each run, as soon as its diagonal ends."""

    def run(lag: int, matches: int, last: int) -> Iterator[tuple[int, int, int]]:
        length = matches - 1 + (1 << (lag - 1).bit_length()) + lag
        if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            yield last - length + 1, length, lag

    before: dict[int, int] = {}  # lag: matches up to the last word
    now: dict[int, int] = {}  # the same, up to this word
    word = -1
    for place, lag in zip([*places, -1], [*lags, 0]):
        if place != word:
            for ended in before.keys() - now.keys():
                yield from run(ended, before[ended], word - 1)
            before, now = now, {}
            if place != word + 1:  # the next word lengthens nothing
                for ended, matches in before.items():
                    yield from run(ended, matches, word)
                before = {}
            word = place
        now[lag] = before.get(lag, 0) + 1


def _kept_text(words: Words, dropped: np.ndarray) -> pa.Array:
    """The words of each text that are not dropped, joined by one space."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(words.bounds, kept, side="right") - 1
    final = np.append(text[1:] != text[:-1], True) if len(kept) else np.zeros(0, dtype=bool)
    edges = np.zeros(len(words.data) + 2, dtype=np.int8)
    # A word is followed by one separator at least, unless it ends its text; that byte becomes the space.
    edges[words.start[kept]] += 1
    edges[words.stop[kept] + ~final] -= 1
    inside = np.cumsum(edges[: len(words.data)], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.stop[kept[~final]]] = 32
    ends = np.concatenate([[0], np.cumsum(inside)])[words.offsets]
    return pa.LargeStringArray.from_buffers(words.texts, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def repeats_of(words: Words) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and text without repeats, for each text of a block."""
    places, lags = earlier_occurrences(words)
    found = np.array(list(ended_runs(places.tolist(), lags.tolist())), dtype=np.int64).reshape(-1, 3)
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    start, length, period = found.T
    change = np.zeros(len(words.keys) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    own = np.searchsorted(words.bounds, start, side="right") - 1
    columns = [pa.array(x) for x in (start - words.bounds[own], length, period)]
    ends = np.searchsorted(own, np.arange(words.texts + 1)).astype(np.int32)
    runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, fields=[pa.field(f.name, pa.int64(), False) for f in RUN]))
    return pa.array(np.diff(words.bounds).astype(np.int64)), runs, _kept_text(words, np.cumsum(change[:-1]) > 0)


def without_repeats(docs: DataFrame, text: str = "text", runs: str = "runs", words: str = "n_words") -> DataFrame:
    """``docs`` with ``text`` collapsed, plus its ``runs`` and number of words before.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period`` in
    words, by start, then period.  A word goes if any run holds it after that run's first
    period; the others stay, joined by one space.  Words lie between ASCII white space and
    are compared exactly.  A null or empty text has no words and becomes empty.  Columns
    named like the new ones are replaced; rows stay as they are, without a shuffle.
    """
    kept = [c for c in docs.columns if c not in (text, runs, words)]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(text, T.StringType()), T.StructField(words, T.LongType()), T.StructField(runs, T.ArrayType(RUN, False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words_of(batch.column(text), SPACES, exact_case=True):
                part = batch.slice(block.first, block.texts)
                count, found, collapsed = repeats_of(block)
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], collapsed, count, found], names=schema.names)

    return docs.select(*kept, text).mapInArrow(run, schema)

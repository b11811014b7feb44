"""Benchmark passages in training texts, found with one FM-index per slice of documents.

The phrases are all windows of ``window`` consecutive words of the benchmark items; a
shorter item is one window.  Only runs of benchmark words that are long enough to hold
a window enter a slice's index, which loses nothing.  Backward search finds the windows
that occur, stored suffix positions place them, and overlapping occurrences merge into
removal spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dalens.llm.fmindex import FMIndex
from dalens.llm.memory import tidy
from dalens.llm.words import PUNCTUATION, Words, words_of

BENCHMARK_BLOCK = 20_000  # items searched in one pass over the documents
SLICE_BYTES = 2 << 20


class Phrases:
    """Windows of a block of benchmark items as rows of word numbers, by length."""

    def __init__(self, items: pa.Array, texts: pa.Array, window: int):
        words, lists = [], []
        for part in words_of(texts, PUNCTUATION):
            for i in range(part.texts):
                lists.append(part.keys[part.bounds[i] : part.bounds[i + 1]])
        words = np.unique(np.concatenate([*lists, np.zeros(0, np.uint64)]))
        self.words = words
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[(words >> np.uint64(44)).astype(np.int64)] = True
        found: dict[int, tuple[list, list]] = {}
        for item, keys in zip(items.to_pylist(), lists):
            if len(keys):
                size = min(window, len(keys))
                rows = np.lib.stride_tricks.sliding_window_view(np.searchsorted(words, keys) + 1, size)
                all_rows, owners = found.setdefault(size, ([], []))
                all_rows.append(rows)
                owners.extend([item] * len(rows))
        self.windows = {}
        for size, (rows, owners) in found.items():
            distinct, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            order = np.argsort(which.ravel(), kind="stable")
            bounds = np.searchsorted(which.ravel()[order], np.arange(len(distinct) + 1))
            self.windows[size] = distinct, bounds, [owners[i] for i in order]
        self.shortest = min(self.windows, default=0)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each word, 0 for words of no item."""
        out = np.zeros(len(keys), dtype=np.int64)
        maybe = np.flatnonzero(self.seen[(keys >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.words, keys[maybe]), len(self.words) - 1)
        same = self.words[at] == keys[maybe]
        out[maybe[same]] = at[same] + 1
        return out

    def found_in(self, words: Words) -> tuple[np.ndarray, list[set]]:
        """Which words lie inside an occurrence, and the items found in each text."""
        hit, items = np.zeros(len(words.keys), dtype=bool), [set() for _ in range(words.texts)]
        if not self.windows:
            return hit, items
        number = self.numbers(words.keys)
        known = np.concatenate([[False], number > 0, [False]])
        # Cut runs of known words at text ends.
        edges = np.flatnonzero(known[1:] != known[:-1])
        starts, stops = edges[::2], edges[1::2]
        inner = words.bounds[1:-1][known[words.bounds[1:-1]] & known[words.bounds[1:-1] + 1]] if words.texts > 1 else np.zeros(0, np.int64)
        inner = np.unique(inner)
        starts, stops = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([stops, inner]))
        long = stops - starts >= self.shortest
        starts, stops = starts[long], stops[long]
        if not len(starts):
            return hit, items
        sizes = stops - starts
        place = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes + 1)[:-1]]), sizes + 1) + np.arange(sizes.sum() + len(sizes))
        ends = np.cumsum(sizes + 1) - 1
        text = number[np.minimum(place, len(number) - 1)]
        text[ends] = 0
        index = FMIndex(text, len(self.words))
        change = np.zeros(len(hit) + 1, dtype=np.int64)
        for size, (rows, bounds, owners) in self.windows.items():
            low, high = index.search(rows)
            some = np.flatnonzero(high > low)
            counts = (high - low)[some]
            if not len(some):
                continue
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at = place[index.locate(np.repeat(low[some], counts) + within)]
            np.add.at(change, at, 1)
            np.add.at(change, at + size, -1)
            text_of = np.searchsorted(words.bounds, at, side="right") - 1
            for t, w in np.unique(np.column_stack([text_of, np.repeat(some, counts)]), axis=0).tolist():
                items[t].update(owners[bounds[w] : bounds[w + 1]])
        return np.cumsum(change[:-1]) > 0, items


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text", cut: bool = False) -> DataFrame:
    """``docs`` plus ``n_words``, ``removed`` (spans of words to remove) and ``items`` (ids found).

    ``removed`` lists word ranges (start, end exclusive) that cover every occurrence of a
    window; they neither touch nor overlap.  With ``cut`` the text loses those words and what
    lies between them.  Null and empty texts have no words and lose none; items without words
    match nothing, and an item without id is removed but not listed.  An item that is
    repeated is listed once.  Existing columns named like the new ones are replaced.

    The benchmark is read in blocks of at most ``BENCHMARK_BLOCK`` items; each block is one
    more step of the same pass over the documents.
    """
    new = [T.StructField("n_words", T.LongType()), T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))), T.StructField("items", T.ArrayType(benchmark.schema[item].dataType))]
    kept = [c for c in docs.columns if c not in ("n_words", "removed", "items")]
    schema = T.StructType([docs.schema[c] for c in kept] + new)
    questions = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    blocks = questions.count() // BENCHMARK_BLOCK + 1
    out = docs.select(*kept, F.lit(None).cast("long").alias("n_words"), F.array().cast(new[1].dataType).alias("removed"), F.array().cast(new[2].dataType).alias("items"))
    for block in range(blocks):
        part = questions.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast((part.column("item").combine_chunks(), part.column("text").combine_chunks()))
        out = out.mapInArrow(tidy(_finder(shared, window, text, schema.names)), schema)
    if cut:
        out = out.mapInArrow(tidy(_cutter(text)), schema)
    return out



def _finder(shared, window: int, text: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(*shared.value, window)
        for batch in batches:
            counts, removed, items = [], [], []
            old_spans, old_items = batch.column("removed").to_pylist(), batch.column("items").to_pylist()
            for words in words_of(batch.column(text), PUNCTUATION, SLICE_BYTES):
                hit, found = phrases.found_in(words)
                for i in range(words.texts):
                    own = hit[words.bounds[i] : words.bounds[i + 1]]
                    row = words.first + i
                    counts.append(len(own))
                    if found[i] or own.any():
                        own = own.copy()
                        for span in old_spans[row]:
                            own[span["start"] : span["end"]] = True
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]]))).tolist()
                        removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                        items.append(sorted({*old_items[row], *(x for x in found[i] if x is not None)}))
                    else:
                        removed.append(old_spans[row])
                        items.append(old_items[row])
            new = {"n_words": counts, "removed": removed, "items": items}
            yield pa.RecordBatch.from_arrays([pa.array(new[n], batch.schema.field(n).type) if n in new else batch.column(n) for n in names], names=names)

    return run


def _cutter(text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lost = np.flatnonzero(pc.greater(pc.list_value_length(batch.column("removed")), 0).to_numpy(zero_copy_only=False))
            new = batch.column(text).to_pylist() if len(lost) else []
            for row in lost.tolist():
                words = next(words_of(pa.array([new[row]]), PUNCTUATION, 0))
                raw, parts, past = new[row].encode(), [], 0
                for span in batch.column("removed")[row].as_py():
                    parts.append(raw[past : words.start[span["start"]]])
                    past = words.stop[span["end"] - 1]
                new[row] = b"".join([*parts, raw[past:]]).decode()
            if len(lost):
                batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(new, batch.column(text).type))
            yield batch

    return run

"""Grades of texts by ordinal regression: one set of hashed-text weights, ordered thresholds.

The cumulative-link model says P(grade <= k) = logistic(threshold_k - w.x).  ``x`` holds
which words and word beginnings a text uses (hashed), and how large a share of its words carries each mix of
punctuation or repeats the word before.  Weights are learned with an L1 penalty, so words
that tell nothing keep no weight, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dalens.llm.memory import give_back, tidy
from dalens.llm.words import SPACES, Words, mixed, words_of

BITS = 19
BEGINNINGS = (5, 7, 9)  # bytes
_MARKS = np.where([not chr(b).isalnum() and b > 32 and b not in (44, 46) and b < 127 for b in range(256)], np.random.default_rng(3).integers(1, 1 << 62, 256), 0).astype(np.uint64)


class Grader(NamedTuple):
    """A fitted model: ``weights`` by hashed feature, ``thresholds`` between grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -40, 40)))


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hashed feature, once for each feature of each text."""
    sizes = np.diff(words.bounds)
    text = np.repeat(np.arange(words.texts), sizes)
    used = text << BITS | (words.keys >> np.uint64(64 - BITS)).astype(np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_MARKS[words.data])])
    marks = sums[words.stop] - sums[words.start]
    again = np.zeros(len(marks), dtype=bool)
    again[1:] = (words.keys[1:] == words.keys[:-1]) & (text[1:] == text[:-1])
    marks[again] = 1
    some = np.flatnonzero(marks)
    kind, count = np.unique(np.stack([text[some].astype(np.uint64), marks[some]]), axis=1, return_counts=True) if len(some) else (np.zeros((2, 0), np.uint64), np.zeros(0, np.int64))
    owner = kind[0].astype(np.int64)
    share = np.log2(1 + 63 * count / np.maximum(sizes[owner], 1)).astype(np.uint64)
    shapes = owner << BITS | (mixed(kind[1] + share * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)
    begun = [text[some] << BITS | (keys >> np.uint64(64 - BITS)).astype(np.int64) for some, keys in map(words.beginnings, BEGINNINGS)]
    both = np.concatenate([used, shapes, *begun])
    return both >> BITS, both & (1 << BITS) - 1


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = []
        for words in words_of(batch.column(1), SPACES):
            owner, feature = features(words)
            pairs = np.unique(owner << BITS | feature)
            lists.extend(np.split((pairs & (1 << BITS) - 1).astype(np.int32), np.searchsorted(pairs >> BITS, np.arange(1, words.texts))))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int32()))], names=["rating", "features"])


def fit(ratings: np.ndarray, owner: np.ndarray, feature: np.ndarray, grades: int, rounds: int = 20, penalty: float = 0.4, rate: float = 0.3, least_texts: int = 5) -> Grader:
    """Learn weights and thresholds from rated texts (``owner``, ``feature``: the texts' features, by text).

    Features of fewer than ``least_texts`` texts get no weight.
    """
    common = np.flatnonzero(np.bincount(feature, minlength=1 << BITS) >= least_texts)
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[common] = np.arange(len(common))
    feature = place[feature]
    told = feature >= 0
    owner, feature = owner[told], feature[told]
    width, texts = len(common), len(ratings)
    total, squares, weights = np.zeros(width), np.zeros(width), np.zeros(width)
    # Start where a text without telling features has the grades' usual chances.
    usual = np.clip(np.cumsum(np.bincount(ratings, minlength=grades))[:-1] / texts, 0.01, 0.99)
    thresholds = np.log(usual / (1 - usual))
    shift = np.full(grades - 1, 1e-6)
    bounds = np.searchsorted(owner, np.arange(texts + 1))
    random = np.random.default_rng(11)
    chunks = np.array_split(np.arange(texts), max(1, texts // 128))
    logistic = lambda x: 1 / (1 + np.exp(np.clip(-x, -40, 40)))
    for _ in range(rounds):
        for i in random.permutation(len(chunks)):
            rows = chunks[i]
            if not len(rows):
                continue
            own, at = owner[bounds[rows[0]] : bounds[rows[-1] + 1]] - rows[0], feature[bounds[rows[0]] : bounds[rows[-1] + 1]]
            score = np.bincount(own, weights[at], minlength=len(rows))
            ends = np.concatenate([[-np.inf], thresholds, [np.inf]])
            grade = ratings[rows]
            high, low = logistic(ends[grade + 1] - score), logistic(ends[grade] - score)
            chance = np.maximum(high - low, 1e-9)
            slope_high, slope_low = high * (1 - high), low * (1 - low)
            by_score = (slope_high - slope_low) / chance / len(rows)
            gradient = np.bincount(at, by_score[own], minlength=width)
            grown = squares + gradient**2
            total += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
            squares = grown
            weights = np.where(np.abs(total) <= penalty, 0.0, -(total - np.sign(total) * penalty) / ((0.01 + np.sqrt(squares)) / rate))
            for k in range(grades - 1):
                step = (np.where(grade == k + 1, slope_low, 0) - np.where(grade == k, slope_high, 0)) / chance
                step = step.mean()
                shift[k] += step**2
                thresholds[k] -= 0.03 * step / np.sqrt(shift[k])
            thresholds = np.maximum.accumulate(thresholds + np.arange(grades - 1) * 1e-6)
    every = np.zeros(1 << BITS)
    every[common] = weights
    return Grader(every, thresholds)


def fitted_grader(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", rating: str = "rating", text: str = "text", most_rated: int = 12_000) -> Grader:
    """A grader learned from at most ``most_rated`` rated texts, chosen by a hash of their key.

    ``ratings`` holds ``key`` and a whole-number grade from 0; rows with a null in either are
    left out.  Without any rated text every text gets the middle score.
    """
    try:
        return _fitted(docs, ratings, key, rating, text, most_rated)
    finally:
        give_back()  # the features fill some 100 MB, which the process would keep


def _fitted(docs: DataFrame, ratings: DataFrame, key: str, rating: str, text: str, most_rated: int) -> Grader:
    chosen = ratings.select(F.col(key).alias("k"), F.col(rating).cast("int").alias("rating")).where("k is not null and rating >= 0").orderBy(F.xxhash64("k"), "k", "rating").limit(most_rated)
    rated = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).join(F.broadcast(chosen), "k")  # at most most_rated rows
    found = rated.select("rating", "text").mapInArrow(_feature_lists, "rating int, features array<int>").toArrow()
    if not found.num_rows:
        return Grader(np.zeros(1 << BITS), np.zeros(1))
    lists = found.column("features").combine_chunks()
    grades, sizes = found.column("rating").to_numpy(), pc.list_value_length(lists).to_numpy()
    del found
    # Order of arrival may differ between runs; the order of the features does not.
    sums = [np.zeros(0)]
    for i in range(0, len(lists), 500):
        own = sizes[i : i + 500]
        sums.append(np.bincount(np.repeat(np.arange(len(own)), own), lists.slice(i, 500).flatten().to_numpy().astype(float) ** 1.01, minlength=len(own)))
    marks = np.lexsort((np.concatenate(sums), grades))
    marks = marks[np.random.default_rng(1).permutation(len(marks))]
    lists = lists.take(pa.array(marks))
    return fit(grades[marks], np.repeat(np.arange(len(marks), dtype=np.int32), sizes[marks]), lists.flatten().to_numpy(), max(2, int(grades.max()) + 1))


def graded(docs: DataFrame, grader: Grader, text: str = "text", expected: str = "expected_grade", tail: str = "top_chance") -> DataFrame:
    """``docs`` plus each text's expected grade and its chance of the highest grade.

    Null and empty texts have no features and get the score of an average text.  Existing
    columns with the two new names are replaced.  Texts stay whole; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast((np.flatnonzero(grader.weights), grader.weights[grader.weights != 0], grader.thresholds))
    kept = [c for c in docs.columns if c not in (expected, tail)]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(expected, T.DoubleType()), T.StructField(tail, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values, thresholds = shared.value
        weights = np.zeros(1 << BITS)
        weights[at] = values
        model = Grader(weights, thresholds)
        for batch in batches:
            scores = [np.zeros(0)]
            for words in words_of(batch.column(text), SPACES):
                owner, feature = features(words)
                tells = weights[feature] != 0
                pairs = np.unique(owner[tells] << BITS | feature[tells])
                scores.append(np.bincount(pairs >> BITS, weights[pairs & (1 << BITS) - 1], minlength=words.texts))
            above = model.above(np.concatenate(scores))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(above.sum(axis=1)), pa.array(above[:, -1])], names=schema.names)

    return docs.select(*kept).mapInArrow(tidy(run), schema)

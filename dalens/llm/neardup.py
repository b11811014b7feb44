"""Documents whose sets of word shingles are alike: a Jaccard join with adaptive prefixes.

Texts with one set are one node.  Every shingle has a place in a global order, rare ones
first, taken from a fixed-size table of counts over all documents.  Two similar sets
share at least ``l`` of the shingles in their prefixes of the form "beyond what may
differ, plus l".  Each document chooses its own ``l``: a longer prefix costs more
postings but asks for more shared shingles before a pair is compared, which pays where
its rare shingles are common ones.

Groups of copies never become all their pairs.  First each node is compared with three
others under the same prefix shingle: the least, the greatest and the most central one,
whose own prefix is the most common.  The text that others were made from is mostly such
a node, so it joins its near copies even where they differ too much from each other.
Links found join into components.  Then nodes in different components are compared, first
within small slices of the nodes under a shingle, at last within all of them, so no link
that could join two components is missed.  Pairs whose sets surely differ too much are
told by a few bits for each node: every shingle flips one of them, so two nodes differ in
at least as many shingles as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dalens.functions.ordering import broadcast_if_small
from dalens.llm.components import components
from dalens.llm.memory import give_back, tidy
from dalens.llm.words import SPACES, mixed, words_of
from dalens.session import materialize

COUNT_BITS = 21
COUNT_PARTS = 64
MOST_SHARED = 8  # longest prefix: asks for this many shared shingles
MARK_BITS = 128  # flipped by a set's shingles, in two 64-bit numbers
COMPARE_COST = 2  # of comparing two sets, in postings read
FIRST_SLICE, SLICE_GROWTH = 64, 16  # nodes compared with each other in the first round, and its growth by round
CHANCE = 0.2  # other documents behind any shingle, by mere chance


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit keys of each text's shingles of ``size`` words."""
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    for words in words_of(column, SPACES):
        keys, total = words.keys, max(0, len(words.keys) - size + 1)
        rolled = np.zeros(total, dtype=np.uint64)
        for i in range(size):
            rolled += keys[i : i + total] * factors[i]
        rolled = mixed(rolled)
        for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if b - a >= size:
                yield np.unique(rolled[a : b - size + 1])
            elif b > a:  # a short text is one shingle, marked by its length
                yield mixed((keys[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield keys[:0]


def set_key(keys: np.ndarray) -> int:
    """One signed 64-bit key for a set."""
    return int(mixed(keys.sum(keepdims=True) * np.uint64(3) + np.uint64(len(keys))).view(np.int64)[0]) if len(keys) else 0


def set_marks(keys: np.ndarray) -> np.ndarray:
    """``MARK_BITS`` bits, each telling whether an odd number of the set's shingles belong to it."""
    held = np.bincount((keys & np.uint64(MARK_BITS - 1)).astype(np.int64), minlength=MARK_BITS) & 1
    return np.packbits(held.astype(np.uint8)).view(np.int64)


def _measured(size: int):
    names = ["id", "n", "node", "mark0", "mark1", "part", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            sizes, nodes, marks = [], [], [np.zeros(0, np.int64)]
            waiting, held = [], 0
            for keys in shingle_sets(batch.column(1), size):
                sizes.append(len(keys))
                nodes.append(set_key(keys))
                marks.append(set_marks(keys))
                waiting.append(keys)
                held += len(keys)
                if held > 1 << 20:
                    counts += np.bincount(np.concatenate(waiting) >> np.uint64(64 - COUNT_BITS), minlength=len(counts))
                    waiting, held = [], 0
            if waiting:
                counts += np.bincount((np.concatenate(waiting) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
            rows, bits = len(sizes), np.concatenate(marks).reshape(-1, 2)
            found = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy())]
            yield pa.RecordBatch.from_arrays([*found, pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary())], names=names)
        parts = [x.tobytes() for x in np.split(counts.astype(np.uint32), COUNT_PARTS)]
        none = pa.nulls(COUNT_PARTS, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, none, none, pa.array(range(COUNT_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=names)

    return run


def _summed(table: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, dtype=np.uint32).astype(np.int64) for x in table["counts"])
    return pd.DataFrame({"part": table["part"][:1], "counts": [total.tobytes()]})


def chosen_prefix(held: np.ndarray, slack: int) -> int:
    """How many shared shingles to ask for, from the estimated documents behind each prefix shingle.

    At most ``sum / l`` documents can share ``l`` of them, and each costs a comparison; every
    shingle of the prefix costs a posting.
    """
    sums = np.cumsum(held)
    options = np.arange(1, len(held) - slack + 1)
    cost = slack + options + sums[slack:] * (1 + COMPARE_COST / options)
    return int(cost.argmin()) + 1


def _posted(shared, size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.frombuffer(shared.value, dtype=np.int64)
        usual = np.median(counts)
        done: set[int] = set()
        for batch in batches:
            tokens, nodes, rules = [], [], []
            for keys in shingle_sets(batch.column(0), size):
                if not len(keys) or (node := set_key(keys)) in done:
                    continue
                done.add(node)
                slack = len(keys) - -(-percent * len(keys) // 100)
                most = min(slack + MOST_SHARED, len(keys))
                held = counts[(keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
                rare = np.argpartition(held, most - 1)[:most] if most < len(keys) else np.arange(most)
                # Ties in count need one order for all documents: take all that tie, then sort by key.
                limit = held[rare].max()
                rare = np.flatnonzero(held <= limit)
                rare = rare[np.lexsort((keys[rare], held[rare]))][:most]
                want = chosen_prefix(np.maximum(held[rare] - usual, 0) + CHANCE, slack)
                rare = rare[: slack + want]
                tokens.append(keys[rare])
                rules.append(len(keys) << 34 | np.arange(1, len(rare) + 1) << 4 | want)
                nodes.append(node)
            lengths = [len(t) for t in tokens]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([*tokens, np.zeros(0, np.uint64)]).view(np.int64)),
                    pa.array(np.repeat(np.array(nodes, dtype=np.int64), lengths)),
                    pa.array(np.concatenate([*rules, np.zeros(0, np.int64)])),
                ],
                names=["token", "node", "rule"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            found = {}
            for keys in shingle_sets(batch.column(0), size):
                if len(keys) and (node := set_key(keys)) not in done:
                    found[node] = keys.view(np.int64)
            done.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], names=["node", "keys"])

    return run


def _linked(pairs: DataFrame, docs: DataFrame, measured: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that are similar enough, by their whole sets, read again from one text each."""
    pairs = materialize(pairs, "neardup")
    if pairs.isEmpty():
        return pairs
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    owners = measured.where("n > 0").groupBy("node").agg(F.min("id").alias("id")).join(nodes, "node", "left_semi").select("id").distinct()
    texts = docs.join(broadcast_if_small(materialize(owners, "neardup")), "id", "left_semi").select("text")
    sets = materialize(texts.mapInArrow(tidy(_sets(size)), "node long, keys array<long>"), "neardup")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("keys").alias("x")), "a").join(sets.select(F.col("node").alias("b"), F.col("keys").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return materialize(both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"), "neardup")


def _open_pairs(placed: DataFrame, within: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that may link and lie in different components, among slices of at most about ``within`` nodes.

    A shingle's nodes fall into a power of two of slices by their keys, so two nodes that
    share several shingles mostly meet under all of them.
    """
    slices = F.pow(F.lit(2), F.greatest(F.lit(0), F.ceil(F.log2(F.col("nodes") / within)))).cast("long")
    placed = placed.withColumn("slice", F.pmod("node", slices))
    node = F.struct("node", "n", "position", "asked", "root", "mark0", "mark1")
    place = ["token", "slice"]
    held = placed.groupBy(*place, "root").count()
    largest = held.groupBy(*place).agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count(F.lit(1)).alias("roots")).where("roots > 1").select(*place, "main")
    open_ = placed.join(largest, place)
    # Of two nodes in different components, at least one lies outside the slice's largest.
    left = open_.where("root <> main").select(*place, node.alias("l"))
    right = open_.select(*place, node.alias("r"), "main")
    wanted = F.least("l.asked", "r.asked")
    # A pair that must share `needed` shingles has `wanted` of them among the first n - needed + wanted
    # of both sets.  For sets of like size that is far less than the prefix kept for any partner.
    needed = F.ceil((percent * (F.col("l.n") + F.col("r.n"))) / F.lit(100 + percent))
    early = (F.col("l.position") + needed <= F.col("l.n") + wanted) & (F.col("r.position") + needed <= F.col("r.n") + wanted)
    differing = F.bit_count(F.col("l.mark0").bitwiseXOR(F.col("r.mark0"))) + F.bit_count(F.col("l.mark1").bitwiseXOR(F.col("r.mark1")))
    return (
        left.join(right, place)
        .where((F.col("l.root") != F.col("r.root")) & ((F.col("r.root") == F.col("main")) | (F.col("l.node") < F.col("r.node"))))
        .where(early & (differing <= F.col("l.n") + F.col("r.n") - 2 * needed) & (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n")))
        .groupBy(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min(wanted).alias("wanted"))
        .where("shared >= wanted")
        .select("a", "b")
    )


def near_duplicate_classes(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when the shingles they share make up at least ``percent`` % of the
    shingles they have together; ``component_id`` is the least key reachable over links.
    Words lie between ASCII white space, A-Z count as a-z; a text of fewer than ``size``
    words is one shingle, and a text without words has none and links with nothing.  Keys
    must be whole numbers; rows that repeat a key are kept.  A row without a key has a
    null class and links nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    made = materialize(docs.mapInArrow(tidy(_measured(size)), "id long, n long, node long, mark0 long, mark1 long, part int, counts binary"), "neardup")
    measured = made.where("part is null").select("id", "n", "node")
    parts = made.where("part is not null").select("part", "counts").groupBy("part").applyInPandas(_summed, "part int, counts binary").toPandas()
    counts = spark.sparkContext.broadcast(b"".join(parts.sort_values("part")["counts"]))  # 16 MB at any input size
    del parts
    give_back()
    named = docs.where("id is not null")
    posted = materialize(named.select("text").mapInArrow(tidy(_posted(counts, size, percent)), "token long, node long, rule long"), "neardup")

    # Prefix shingles of one node only, by far the most, can link nothing.
    common = posted.groupBy("token").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("nodes")).where("first <> last")
    shared = materialize(posted.join(common, "token").withColumns({"n": F.expr("rule >> 34"), "position": F.expr("rule >> 4 & 1073741823"), "asked": F.expr("rule & 15")}).drop("rule"), "neardup")
    # This step only saves work for the next, so half the shared shingles asked for will do.
    several = shared.where("nodes > 2")
    weights = several.groupBy("node").agg(F.sum("nodes").alias("weight"))
    central = several.select("token", "node").join(weights, "node").groupBy("token").agg(F.max_by("node", F.struct("weight", "node")).alias("central"))
    ends = (
        shared.join(central, "token", "left")
        .select("node", "asked", F.explode(F.array_distinct(F.array("first", "last", F.coalesce("central", "first")))).alias("end"))
        .where("node <> end")
    )
    stars = ends.groupBy(F.least("end", "node").alias("a"), F.greatest("end", "node").alias("b")).agg(F.count(F.lit(1)).alias("held"), F.max("asked").alias("asked")).where("2 * held >= asked").select("a", "b")
    shared = shared.drop("first", "last")
    rooted = components(_linked(stars, named, measured, size, percent))

    # Slices of each shingle's nodes first, ever larger ones next, and at last whole: what links
    # in a slice joins components, so the later and larger rounds have few pairs left to compare.
    most, within = shared.agg(F.max("nodes")).first()[0] or 0, FIRST_SLICE
    marks = made.where("n > 0").groupBy("node").agg(F.min("mark0").alias("mark0"), F.min("mark1").alias("mark1"))
    placed = None
    while True:
        if placed is None:
            placed = materialize(shared.join(marks, "node").join(rooted, "node", "left").withColumn("root", F.coalesce("root", "node")), "neardup")
        more = _linked(_open_pairs(placed, within, percent), named, measured, size, percent)
        joined = not more.isEmpty()
        if joined:
            rooted = components(rooted.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
            placed = None
        if within >= most:
            break
        within = within * SLICE_GROWTH if joined else most
    classed = measured.join(rooted, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = classed.where("n > 0").groupBy("root").agg(F.min("id").alias("least"))
    return classed.join(least, "root", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))

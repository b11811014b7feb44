"""Exact top-k search by inner product with M-trees.

Inner products become distances by one more coordinate: with x' = (x, sqrt(M^2 - |x|^2))
and q' = (q, 0), |q' - x'|^2 = |q|^2 + M^2 - 2 q.x, so the nearest vector has the highest
product.  The vectors are dealt into trees of bounded size.  A tree's pages hold pivots
with covering radii and distances to their parent; a search opens pages by their least
possible distance, and leaves out every entry that the triangle inequality already rules
out from stored distances.  Each tree gives its k best, and Spark merges them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE = 128
FANOUT = 24
TREE_ROWS = 20_000
QUERY_BLOCK = 100_000  # queries that are broadcast at a time


def scaled(column: pa.Array | pa.ChunkedArray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and their components as floor(scale * x)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(np.bincount(lengths[lengths > 0]).argmax()) if (lengths > 0).any() else 0
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    broken = np.bincount(rows, ~np.isfinite(values), minlength=len(lengths)) > 0
    good = (lengths == width) & (lengths > 0) & ~broken
    return good, np.floor(values[good[rows]] * scale).reshape(-1, width) if width else np.zeros((0, 0))


class MTree:
    """A metric tree over whole-number vectors, loaded at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        norms = (vectors**2).sum(axis=1)
        self.top = float(norms.max())
        self.points = np.hstack([vectors, np.sqrt(self.top - norms)[:, None]])
        self.random = np.random.default_rng(5)
        self.pages: list[tuple] = []
        pivot = self.points.mean(axis=0)
        self.root = self._load(np.arange(len(ids)), pivot)
        self.pivot = pivot

    def _load(self, rows: np.ndarray, pivot: np.ndarray) -> int:
        """Add the page of ``rows``; each entry keeps its distance to ``pivot``, the parent's."""
        if len(rows) > PAGE:
            pivots = self.points[self.random.choice(rows, FANOUT, replace=False)]
            apart = ((pivots**2).sum(axis=1) - 2 * self.points[rows] @ pivots.T).argmin(axis=1)
            parts = [(pivots[i], rows[apart == i]) for i in range(FANOUT) if (apart == i).any()]
            if len(parts) > 1:
                children = np.array([self._load(r, p) for p, r in parts])
                centres = np.array([p for p, _ in parts])
                radii = np.array([np.sqrt(((self.points[r] - p) ** 2).sum(axis=1)).max() for p, r in parts])
                self.pages.append((False, centres, np.sqrt(((centres - pivot) ** 2).sum(axis=1)), radii, children))
                return len(self.pages) - 1
        away = np.sqrt(((self.points[rows] - pivot) ** 2).sum(axis=1))
        self.pages.append((True, self.vectors[rows], away, None, rows))
        return len(self.pages) - 1

    def search(self, query: np.ndarray, k: int, but: int) -> list[tuple[int, int]]:
        """The ``k`` highest (product, -id) of vectors other than ``but``."""
        slack = 1e-3  # above rounding errors of distances between whole-number vectors
        point = np.append(query, 0.0)
        reach = float(query @ query) + self.top
        best: list[tuple[int, int]] = []
        limit = np.inf
        pages = [(0.0, self.root, float(np.sqrt(((point - self.pivot) ** 2).sum())))]
        while pages:
            least, page, to_pivot = heapq.heappop(pages)
            if least > limit:
                break
            leaf, data, away, radii, rows = self.pages[page]
            if leaf:
                open_ = np.abs(to_pivot - away) <= limit
                products, found = data[open_] @ query, self.ids[rows[open_]]
                if len(best) == k:
                    ok = products >= best[0][0]
                    products, found = products[ok], found[ok]
                for product, number in zip(products.astype(np.int64).tolist(), found.tolist()):
                    if number != but:
                        (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (product, -number))
                if len(best) == k:
                    limit = np.sqrt(max(0.0, reach - 2 * best[0][0])) + slack
            else:
                open_ = np.abs(to_pivot - away) - radii <= limit
                distance = np.sqrt(((data[open_] - point) ** 2).sum(axis=1))
                for d, r, child in zip(distance.tolist(), radii[open_].tolist(), rows[open_].tolist()):
                    if d - r <= limit:
                        heapq.heappush(pages, (max(d - r, 0.0), child, d))
        return sorted(best, reverse=True)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest whole-number inner products.

    Components count as floor(``scale`` * x).  A vector is never its own result; ties go to
    the smaller id.  Rows with a null id, a null vector, or null or non-finite components take
    no part, nor do vectors of another length than most.  Repeated rows count once.
    Queries are searched in blocks against all vectors.
    """
    data = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where("vec_id is not null and vector is not null")
    asked = queries.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector")).where("vec_id is not null and vector is not null")
    trees = data.count() // TREE_ROWS + 1
    blocks = asked.count() // QUERY_BLOCK + 1
    dealt = data.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)))
    spark, found = vectors.sparkSession, []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(blocks)) == block).toArrow()
        good, values = scaled(part.column("vector"), scale)
        shared = spark.sparkContext.broadcast((part.column("vec_id").to_numpy()[good], values))
        found.append(dealt.groupBy("tree").applyInArrow(_searcher(shared, k, scale), "query_id long, vec_id long, score long"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return every.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int, scale: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        asked, queries = shared.value
        good, values = scaled(table.column("vector"), scale)
        ids = table.column("vec_id").to_numpy()[good]
        rows = []
        if len(ids) and len(asked) and values.shape[1] == queries.shape[1]:
            _, first = np.unique(np.column_stack([ids, values.astype(np.int64)]), axis=0, return_index=True)
            tree = MTree(ids[first], values[first])
            rows = [(q, -n, s) for q, query in zip(asked.tolist(), queries) for s, n in tree.search(query, k, q)]
        columns = list(zip(*rows)) if rows else [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return run

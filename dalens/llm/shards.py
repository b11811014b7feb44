"""Shards of near equal bytes, tokens and rows: vector bin packing of groups that stay together.

Each group (equal texts, say) is a vector of its measures.  The next group, largest
first, goes to the shard where the dot product of that vector with the shard's
residual capacity is highest.  Then groups of the fullest shard are moved to an emptier one,
or swapped with its groups, while that evens out the shards, their first measure above all.

Only a bounded summary is packed in one place.  Groups above a fixed part of a shard's
capacity are packed by themselves; their number has a bound, as together they cannot
exceed all shards.  The others are gathered by hash into a fixed number of bundles.
A group too large for one shard is first split into pieces, each a quarter of a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dalens.session import materialize

BUNDLES = 8192
LARGE_PART = 64  # groups above 1/64 of a shard are packed by themselves
FIRST_MEASURE = 100.0  # weight of the first measure against each other one when shards are evened out
EVEN = 1e-4  # of a shard's share; a difference in the first measure not worth another move
SLICES = 256  # of a shard, for numbering its rows in parallel


def placed(demands: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``demands`` (one column per measure)."""
    capacity = np.maximum(demands.sum(axis=0) / shards, 1e-9)
    need = demands / capacity
    residual = np.ones((shards, need.shape[1]))
    out = np.zeros(len(need), dtype=np.int32)
    for i in np.argsort(-need.max(axis=1), kind="stable"):
        out[i] = best = int((residual @ need[i]).argmax())
        residual[best] -= need[i]
    return evened(need, out, shards)


def evened(need: np.ndarray, shard: np.ndarray, shards: int) -> np.ndarray:
    """``shard`` after moves and swaps out of the fullest shard, each of which lowers the weighted sum of squared loads.

    ``need`` holds each row's measures as parts of one shard's share.
    """
    weight = np.ones(need.shape[1])
    weight[0] = FIRST_MEASURE
    load = np.stack([np.bincount(shard, column, shards) for column in need.T], axis=1)
    nothing = np.zeros((1, need.shape[1]))
    open_ones = np.arange(shards)  # a shard that no exchange helps, such as one filled by a single row, is left as it is
    while len(open_ones) > 1 and np.ptp(load[open_ones, 0]) > EVEN:
        *others, full = open_ones[np.argsort(load[open_ones, 0], kind="stable")]
        leaving = np.flatnonzero(shard == full)
        for other in others:
            coming = np.flatnonzero(shard == other)
            moved = np.concatenate([need[leaving], nothing])[:, None] - np.concatenate([need[coming], nothing])[None]
            change = (moved * (moved - (load[full] - load[other]))) @ weight
            a, b = np.unravel_index(change.argmin(), change.shape)
            if change[a, b] < -EVEN**2:
                load[full] -= moved[a, b]
                load[other] += moved[a, b]
                shard[leaving[a : a + 1]] = other
                shard[coming[b : b + 1]] = full
                break
        else:
            open_ones = open_ones[open_ones != full]
    return shard


def in_shards(rows: DataFrame, key: str, group: str, measures: Sequence[str], shards: int) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``group`` is a 64-bit hash whose equal values stay together while one shard can hold
    them; ``measures`` are numbers to balance jointly, besides the row count.  Null
    measures count as 0, null groups as one group.  Repeated rows get slots of their own.
    Existing columns named shard or slot are replaced.
    """
    rows = rows.drop("shard", "slot")
    work = materialize(
        rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(F.col(group), F.lit(0)).alias("g"), F.xxhash64(F.col(key)).alias("k"), *[F.coalesce(F.col(m), F.lit(0)).cast("double").alias(f"m{i}") for i, m in enumerate(measures)], F.lit(1.0).alias(f"m{len(measures)}")),
        "shards",
    )
    names = [f"m{i}" for i in range(len(measures) + 1)]
    sums = [F.sum(m).alias(m) for m in names]
    groups = work.groupBy("g").agg(*sums)
    total = groups.agg(*sums).first()
    capacity = [max((total[m] or 0.0) / shards, 1e-9) for m in names]
    share = F.greatest(*[F.col(m) / c for m, c in zip(names, capacity)])
    # At most measures * shards * LARGE_PART groups can be this large.
    large = groups.where(share > 1 / LARGE_PART).select("g", F.when(share > 1, F.ceil(share * 4)).otherwise(F.lit(1)).alias("pieces"))
    units = work.join(F.broadcast(large), "g", "left").select(
        "row", "k", *names,
        F.when(F.col("pieces").isNull(), F.pmod("g", F.lit(BUNDLES))).otherwise(F.col("g")).alias("unit"),
        F.when(F.col("pieces").isNull(), F.lit(-1)).otherwise(F.pmod("k", F.col("pieces"))).alias("piece"),
    )

    def pack(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["unit", "piece"])
        return table[["unit", "piece"]].assign(shard=placed(table[names].to_numpy(), shards))

    # The summary has at most BUNDLES + large groups and pieces, whatever the number of rows.
    where = units.groupBy("unit", "piece").agg(*sums).withColumn("all", F.lit(0)).groupBy("all").applyInPandas(pack, "unit long, piece long, shard int")
    sharded = materialize(units.join(F.broadcast(where), ["unit", "piece"]).select("row", "k", "shard", F.pmod("k", F.lit(SLICES)).alias("slice")), "shards")
    before = sharded.groupBy("shard", "slice").count().select("shard", "slice", (F.sum("count").over(Window.partitionBy("shard").orderBy("slice")) - F.col("count")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("k", "row")) - 1
    numbered = sharded.withColumn("inside", inside).join(F.broadcast(before), ["shard", "slice"])  # shards * SLICES rows
    return numbered.select("row.*", "shard", (F.col("before") + F.col("inside")).cast("long").alias("slot"))

"""Connected components of a link table, as Spark jobs over the links alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dalens.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); the root is its component's least node.

    Every node is linked to the least node around it, then to the least below it, until
    nothing changes; the number of rounds grows with the logarithm of the longest chain.
    Each round writes its links, so a lost executor repeats one round at most.
    """
    now = materialize(_downward(links), "components")
    mark = _fingerprint(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        up = materialize(_downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))), "components")
        low = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(low, "a")
        now = materialize(_downward(down.select("b", "m").union(down.select("a", "m")).toDF("a", "b")), "components")
        last, mark = mark, _fingerprint(now)
        if mark == last:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

"""Consecutive positions in a total order, computed without a one-task window.

A window without ``partitionBy`` moves every row into one task.  Here the
rows are range-partitioned and sorted by Spark as usual and tagged with their
partition and position; the tagged rows are written once to the checkpoint
folder, so every later read sees the same partition assignment even though
range boundaries come from sampling and shuffle order may vary.  Each
partition's row count (one small row per partition) becomes a running offset
that is broadcast back; that side is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dalens.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_row_order(df: DataFrame, order: Sequence[Column], name: str = "row_order", kind: str = "int") -> DataFrame:
    """``df`` plus a 1-based column ``name`` of type ``kind`` giving each row's position in ``order``.

    ``order`` should be a total order (ties make positions among tied rows
    arbitrary, though still consecutive and unique).
    """
    tagged = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "row-order",
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast(kind))
        .drop("_part", "_mono", "_offset")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df

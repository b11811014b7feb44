"""Token ids of a corpus as packed files, written and read by Spark.

A packed corpus is a folder of Parquet files in key order.  A row is a segment: whole
documents' keys and lengths, and their ids as independently coded, checksummed blocks
(see ``rangecoder``).  ``part`` and ``segment`` give the order of the segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dalens.llm.bpe import slices
from dalens.llm.memory import one_thread_a_task, tidy
from dalens.llm.pieces import column_encoder
from dalens.llm.rangecoder import BLOCK, LANES, packed, unpacked
from dalens.llm.words import text_buffers

SEGMENT_IDS = BLOCK * LANES

_SEGMENT = "part int, segment int, keys array<long>, lengths array<long>, blocks array<binary>, checksums array<long>"


def write_tokens(docs: DataFrame, folder: str, vocabulary_json: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, to ``folder`` in ascending order of ``key``.

    Null and empty texts have the end id alone; null keys come first; rows that repeat a
    key follow each other.  The vocabulary must have at most 65,536 ids.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one_thread_a_task()
        tool, segment, part = column_encoder(shared.value), 0, 0
        keys, ids, held = [], [], 0

        def row() -> pa.RecordBatch:
            blocks, sums = packed(np.concatenate(ids))
            values = [[part], [segment], [keys], [[len(i) for i in ids]], [blocks], [sums]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names=["part", "segment", "keys", "lengths", "blocks", "checksums"])

        for whole in batches:
            for batch in slices(whole, "text"):
                part = batch.column("part")[0].as_py()
                at, data = text_buffers(batch.column("text"))
                found, sizes = tool.encode(data, at)
                ends = np.cumsum(sizes)
                found = np.split(np.insert(found, ends, end_id), (ends + np.arange(1, len(ends) + 1))[:-1])
                for k, i in zip(batch.column("key").to_pylist(), found):
                    if held and held + len(i) > SEGMENT_IDS:
                        yield row()
                        keys, ids, held, segment = [], [], 0, segment + 1
                    keys.append(k)
                    ids.append(i)
                    held += len(i)
        if keys:
            yield row()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", F.crc32("text"))
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(tidy(run), _SEGMENT).write.mode("errorifexists").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``key, start, ids`` of every document in a packed folder; ``start`` counts the ids of all documents before it.

    A damaged block fails the read.
    """
    stored = spark.read.schema(_SEGMENT).parquet(folder)
    sizes = stored.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids"))
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids"))  # one row per partition written
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    inner = (F.sum("ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("ids")).alias("inner")
    starts = sizes.select("part", "segment", "ids", inner).join(before, "part").select("part", "segment", (F.col("inner") + F.col("before")).alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, lengths, blocks, sums = (batch.column(n)[i] for n in ("keys", "lengths", "blocks", "checksums"))
                ends = np.cumsum(lengths.values.to_numpy())
                ids = unpacked(blocks.as_py(), sums.as_py(), int(ends[-1])).astype(np.int32)
                place = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                inner = np.concatenate([[0], ends[:-1]])
                table = pa.RecordBatch.from_arrays([pa.repeat(batch.column("part")[i], len(ends)), pa.repeat(batch.column("segment")[i], len(ends)), keys.values, pa.array(inner), pa.ListArray.from_arrays(place, pa.array(ids))], names=["part", "segment", "key", "inner", "ids"])
                for first in range(0, len(ends), 1000):
                    yield table.slice(first, 1000)

    found = stored.select("part", "segment", "keys", "lengths", "blocks", "checksums").mapInArrow(tidy(run), "part int, segment int, key long, inner long, ids array<int>")
    return found.join(F.broadcast(starts), ["part", "segment"]).select("key", (F.col("first") + F.col("inner")).alias("start"), "ids")  # one row per 4 million ids


def ids_checksum(docs: DataFrame) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` of documents with their ``ids``: crc32 of little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            values, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("start"), pc.list_value_length(lists).cast(pa.int64()), pa.array(sums, pa.int64())], names=["key", "start", "n_tokens", "ids_crc32"])

    return docs.mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")

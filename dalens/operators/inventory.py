"""What fields JSON records really carry, found without knowing their schema."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def fields_of(record: Any) -> Iterator[tuple[str, str]]:
    """``path, json_type`` of every value inside a record.

    A path joins the keys that lead to a value by ``.``, with ``[]`` after one whose array
    holds it.  All numbers are one type.
    """
    waiting = [("", record)]
    while waiting:
        path, value = waiting.pop()
        if path:
            yield path, _TYPES.get(type(value), "number")
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]


def field_inventory(records: DataFrame, by: str = "run_id", record: str = "record") -> DataFrame:
    """``<by>, path, json_type, value_count, record_count`` over JSON records given as text.

    A walk over values of unknown depth has no built-in form, so it runs in Python; each batch
    of records is counted where it is read, and only the counts are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values: Counter = Counter()
            holders: Counter = Counter()
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = Counter(fields_of(json.loads(text)))
                for field, count in found.items():
                    values[group, *field] += count
                    holders[group, *field] += 1
            groups, paths, types = zip(*values) if values else ((), (), ())
            columns = [pa.array(groups, pa.string()), pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(values.values(), pa.int64()), pa.array([holders[f] for f in values], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[by, "path", "json_type", "value_count", "record_count"])

    counted = records.select(by, record).mapInArrow(run, f"{by} string, path string, json_type string, value_count long, record_count long")
    return counted.groupBy(by, "path", "json_type").agg(F.sum("value_count").alias("value_count"), F.sum("record_count").alias("record_count"))

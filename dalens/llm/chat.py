"""Conversations as training text: turns marked by control strings, replies marked for the loss.

A template says how a conversation looks (see ``templates``).  Control strings that occur
inside a text are escaped, so a text can never open or close a turn, and ``read_back``
returns every role and text as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dalens.llm.templates import FILTERS, compiled

TEMPLATE = """\
{% for turn in turns %}<|im_start|>{{ turn.role | name }}
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | guarded }}{% endgeneration %}{% else %}{{ turn.text | guarded }}{% endif %}<|im_end|>
{% endfor %}{% if prompt %}<|im_start|>assistant
{% endif %}"""

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_NAME_ESCAPES = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}
_NAME_READ = {v[1]: k for k, v in _NAME_ESCAPES.items()}


def guarded(text: str) -> str:
    """``text`` without any ``<|``: a backslash goes between, one more than stood there."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unguarded(text: str) -> str:
    """The text that ``guarded`` changed."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _name(role: str) -> str:
    return re.sub(r"[\\\n|]", lambda c: _NAME_ESCAPES[c[0]], role)


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda c: _NAME_READ[c[1]], name)


def conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """``<key>, turns``: each conversation's roles and texts, from one row per turn.

    Order: by ``turn``, rows without one last; ties by role, then text.  A null role or text
    is empty.  Repeated rows stay.  Rows without a key make one conversation without a key.
    """
    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", empty("role"), empty("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return rows.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def formatted(talks: DataFrame, template: str = TEMPLATE, constants: Mapping[str, Any] | None = None) -> DataFrame:
    """``talks`` with its ``turns`` rendered: ``formatted`` text and ``loss`` spans in characters.

    ``constants`` are names with one value for all conversations; with the usual template,
    ``{"prompt": True}`` ends each text with the opening of a reply.
    """
    kept = [c for c in talks.columns if c not in ("turns", "formatted", "loss")]
    span = T.StructType([T.StructField("start", T.LongType(), False), T.StructField("end", T.LongType(), False)])
    schema = T.StructType([*[talks.schema[c] for c in kept], T.StructField("formatted", T.StringType()), T.StructField("loss", T.ArrayType(span, False))])
    fixed = {"prompt": False, **(constants or {})}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template, fixed, {**FILTERS, "guarded": guarded, "name": _name})
        spans = pa.list_(pa.struct([pa.field("start", pa.int64(), False), pa.field("end", pa.int64(), False)]))
        for batch in batches:
            texts, marks = [], []
            for turns in batch.column("turns"):
                text, marked = render({"turns": turns.as_py() or []})
                texts.append(text)
                marks.append([{"start": a, "end": b} for a, b in marked])
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string()), pa.array(marks, spans)], names=schema.names)

    return talks.select(*kept, "turns").mapInArrow(run, schema)


def read_back(texts: DataFrame) -> DataFrame:
    """``texts`` plus the ``turns`` read from ``formatted`` and the ``learned`` text under its ``loss`` spans.

    Reads what the usual template writes; an opening without an end is no turn.
    """
    kept = [c for c in texts.columns if c not in ("turns", "learned")]
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType([*[texts.schema[c] for c in kept], T.StructField("turns", T.ArrayType(turn)), T.StructField("learned", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, learned = [], []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist()):
                turns.append([{"role": _role(name), "text": unguarded(said)} for name, said in _TURN.findall(text)])
                learned.append("".join([unguarded(text[span["start"] : span["end"]]) for span in loss]))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(turns, pairs), pa.array(learned, pa.string())], names=schema.names)

    return texts.select(*kept).mapInArrow(run, schema)

"""Memory of Python processes that live on, given back after a task or a large step."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import pyarrow as pa

_caches: list[Callable[[], None]] = []


def emptied_after_tasks(clear: Callable[[], None]) -> Callable[[], None]:
    """Have ``clear`` called at the end of every task that runs through ``tidy``."""
    _caches.append(clear)
    return clear


def give_back() -> None:
    """Empty caches, and return free memory of this process to the system."""
    for clear in _caches:
        clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim is not None:
        trim(0)


def one_thread_a_task() -> None:
    """Keep the ``tokenizers`` library from starting threads in this worker: each would hold memory of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, after which caches are emptied and free memory goes back to the system."""

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            give_back()

    return tidied


def tidy_group(run: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``run`` for ``applyInArrow``, with or without a second table; free memory goes back after each group."""

    def one(table: pa.Table) -> pa.Table:
        try:
            return run(table)
        finally:
            give_back()

    def two(table: pa.Table, beside: pa.Table) -> pa.Table:
        try:
            return run(table, beside)
        finally:
            give_back()

    return one if run.__code__.co_argcount == 1 else two

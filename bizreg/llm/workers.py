"""Memory of Python workers, which Spark reuses from stage to stage."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

from bizreg.llm import tokens

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Give back what this process no longer needs."""
    tokens.forget_encoders()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def leaving_no_memory(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """A function for ``mapInArrow`` that starts and ends with little memory."""

    def tidied(batches: Batches) -> Batches:
        release_memory()
        try:
            yield from run(batches)
        finally:
            release_memory()

    return tidied

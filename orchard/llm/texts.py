"""Helpers that the text operators share."""
from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of a text: runs without spaces, tabs and line breaks
    (bytes 09-0D and 20), with A-Z in lower case. None has no words."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def chunks(texts: Iterable[str | None], size: int = 1_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts in pieces of about `size` characters, each with the
    position of its first text, so that a long column is never expanded at once."""
    start, held, total = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text)
        total += len(text or "") + 1
        if total >= size:
            yield start, held
            start, held, total = i + 1, [], 0
    if held:
        yield start, held


def release() -> None:
    """Hands freed memory back to the system. Spark keeps a Python process for
    later tasks, and with it all that its allocators still hold."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU library has it
    if trim:
        trim(0)


def releasing(task: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]):
    """The same task, which hands freed memory back before it begins, as earlier
    tasks may have left some, and at its end."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        yield from task(batches)
        release()

    return run


def text_blocks(docs: DataFrame, block_bytes: int, *parts: Column) -> tuple[int, Column]:
    """The number of blocks, and the one that each row is in, such that a block
    holds about `block_bytes` of text at every size of the table."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // block_bytes
    return count, F.pmod(F.xxhash64(*parts), F.lit(count)).cast("int")


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(values, first)


#: Characters that Python's str.split() takes for white space, Unicode doesn't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_UNSPACED = re.compile("[^\t-\r \x85\xa0  -     　]+")


def spaced_words(text: str) -> list[str]:
    """The parts of a text between Unicode white space."""
    return _UNSPACED.findall(text) if _SEPARATORS.search(text) else text.split()

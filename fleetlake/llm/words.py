"""Words of many texts at once, on Arrow columns inside Spark tasks.

A word is a run of characters other than the space and the control characters
U+0009 to U+000D. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Bytes of text that one step inside a task works on; a single longer text is one step.
STEP_BYTES = 2 << 20


def steps(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that the texts of ``column`` in each take about ``max_bytes``."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(size, dtype=np.int64) // max_bytes)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)
        # Workers live on after a task, next to the JVM.
        pa.default_memory_pool().release_unused()


def map_steps(df: DataFrame, column: str, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Applies ``fn`` to pieces of ``df`` with a bounded amount of text each; None gives no rows."""
    def run(batches):
        for step in steps(batches, column):
            out = fn(step)
            if out is not None and out.num_rows:
                yield out
    return df.mapInArrow(run, schema)


class Words(NamedTuple):
    """``distinct[codes[bounds[i]:bounds[i + 1]]]`` are the words of text i."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, distinct, bounds = coded.indices.to_numpy(), coded.dictionary, bounds - bounds[0]
    # White space at either end of a text leaves an empty string there.
    empty = pc.index(distinct, pa.scalar("")).as_py() if len(distinct) else -1
    if empty >= 0:
        keep = codes != empty
        bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
        codes = codes[keep]
    return Words(distinct, codes, bounds)


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The text that each element belongs to, from the bounds of the texts."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each pair of neighbouring bounds."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers, alike in every process."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

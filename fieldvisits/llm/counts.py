"""Corpus-wide counts in arrays of fixed length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCKS = 32


def corpus_counts(rows: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], slots: int) -> np.ndarray:
    """The sum of ``count(batch)`` over all of ``rows``; each call gives ``slots`` counts.

    A task adds up its own batches, then the blocks of the array are added up in
    parallel, so what moves depends on the number of tasks and ``slots`` (a multiple of
    BLOCKS) alone.
    """
    schema = "block long, counts binary"

    def part(batches):
        total = np.zeros(slots, np.uint64)
        for batch in batches:
            total += count(batch).astype(np.uint64)
        blocks = total.reshape(BLOCKS, -1)
        yield pa.RecordBatch.from_pydict({"block": list(range(BLOCKS)), "counts": [x.tobytes() for x in blocks]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, row in zip(batch["block"].to_pylist(), batch["counts"]):
                sums[block] = sums.get(block, 0) + np.frombuffer(row.as_buffer(), np.uint64)
        for block, total in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "counts": [total.tobytes()]})

    merged = rows.mapInArrow(part, schema).repartition(BLOCKS, "block").mapInArrow(add, schema)
    out = np.zeros((BLOCKS, slots // BLOCKS), np.uint64)
    for row in merged.collect():  # BLOCKS rows, 8 * slots bytes in total
        out[row["block"]] = np.frombuffer(row["counts"], np.uint64)
    return out.reshape(slots)

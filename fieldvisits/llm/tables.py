"""Tables of a corpus folder, samples of them, and runs of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of ``rows`` (doc_id, ...) at most, always the same, drawn by a hash of doc_id.

    Small enough to be sent to every task when ``most`` is.
    """
    parts = 1 << 20
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < round(parts * share))


def likely_rows(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``keys``, to shrink a join's shuffle.

    Every row with a key stays.  The keys are sent to all tasks as one bit each of at most
    8 MB; with very many keys more of the other rows stay too.
    """
    width, slots = 1 << 15, 1 << 26
    slot = F.pmod(F.xxhash64(column), F.lit(slots))
    place = lambda df: df.withColumns({"_block": F.floor(slot / width), "_bit": slot % width})
    bits = place(keys.select(column)).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    found = place(rows).join(F.broadcast(bits), "_block").where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1)
    return found.select(*rows.columns)


#: Bytes that an ordinary binary column of one batch can hold.
BINARY_BYTES = (1 << 31) - 1


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """All rows of ``parts`` as one batch.  Binary columns too large for that get 64-bit offsets."""
    rows = pa.Table.from_batches(parts)
    if rows.nbytes > BINARY_BYTES:
        rows = rows.cast(pa.schema([f.with_type(pa.large_binary()) if pa.types.is_binary(f.type) else f for f in rows.schema]))
    (batch,) = rows.combine_chunks().to_batches() or [parts[0]]
    return batch


def key_runs(batches, key: str) -> Iterator[pa.RecordBatch]:
    """Batches cut so that no run of equal keys is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1][key][-1].as_py() != keys[0]):
            yield _joined([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _joined(held)
